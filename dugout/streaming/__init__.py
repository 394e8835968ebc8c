"""Incremental refresh with Structured Streaming and keyed merges."""
