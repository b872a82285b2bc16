"""Structured Streaming ingest of usage feed files."""
