"""Structured Streaming jobs: counting, typed table, landing ingest, series refresh, and their topics."""
