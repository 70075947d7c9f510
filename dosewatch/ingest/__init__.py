"""Ingest CSV export lines into typed tables validated against the schema's constraints."""
