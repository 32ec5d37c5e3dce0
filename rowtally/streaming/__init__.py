"""Structured Streaming jobs: incremental grid counts and replica freshness."""
