"""Readers and writers of landed files and stored tables."""
