"""Structured Streaming jobs: audit-log ingest, event counts, change feed and version maintenance."""
