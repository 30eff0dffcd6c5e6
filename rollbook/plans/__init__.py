"""Batch jobs that read input, run analyses or upserts, and write tables."""
