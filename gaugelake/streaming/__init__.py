"""Structured Streaming versions of the ingestion, metrics and alerting jobs."""
