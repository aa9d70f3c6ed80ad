"""Bike time trials."""
