"""Structured Streaming versions of the feed and ingest jobs."""
