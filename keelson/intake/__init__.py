"""Ingestion of external files and edits: validation, loading and merging into stored tables."""
