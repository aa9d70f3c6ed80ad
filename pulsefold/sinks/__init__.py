"""Idempotent writers for form tables, keyed tables, CSV reports and plain files."""
