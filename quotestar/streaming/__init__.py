"""Structured Streaming jobs: ingestion, CSV loading, coin history and the price fact."""
