"""Strength sets recorded by a linear encoder."""
