"""Structured Streaming jobs: continuous bronze ingestion and running monthly indicators."""
