"""Structured Streaming jobs: topic sources, live per-area tables, routing."""
