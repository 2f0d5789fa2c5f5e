"""Structured Streaming jobs: price ingestion, report refresh and departure updates."""
