"""Readers and writers for Parquet folders, published releases, CSV exports and databases."""
