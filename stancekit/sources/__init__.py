"""Readers, writers, working copies and raw JSON-line ingest."""
