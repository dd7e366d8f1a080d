"""Entry points taking a session and the folder of landed tables."""
