"""Structured Streaming jobs: drop ingest, latest responses, history, monitoring and alerts."""
