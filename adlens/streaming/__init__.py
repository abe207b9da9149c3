"""Structured Streaming versions of the ingest, report and profile jobs."""
