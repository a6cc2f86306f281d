"""Structured Streaming jobs: raw-line ingest, scoring, live reports and version merging."""
