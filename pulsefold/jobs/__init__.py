"""Idempotent batch jobs that read input folders, run the plans and write tables."""
