"""Structured Streaming jobs: topic ingest and streaming aggregates."""
