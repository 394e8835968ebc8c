"""Stored tables, day partitions and landed files."""
