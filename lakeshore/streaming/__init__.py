"""Structured Streaming jobs: document totals and file ingestion."""
