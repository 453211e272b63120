"""Structured Streaming jobs: real-time scoring, running aggregates, deduplication and alerts."""
