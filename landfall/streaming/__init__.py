"""Structured Streaming versions of the routing, alerting and ingest jobs."""
