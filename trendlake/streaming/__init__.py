"""Structured Streaming versions of the refine stage and running chart counts."""
