"""Readers and writers for CSV folders, Parquet datasets and catalog tables."""
