"""Structured Streaming jobs: the ingest stream and live metrics."""
