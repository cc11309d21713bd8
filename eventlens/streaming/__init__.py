"""Structured Streaming ingest of raw records into the log and the rollups."""
