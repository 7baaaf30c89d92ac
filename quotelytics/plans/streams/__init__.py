"""Streaming jobs: named queries and their reference SQL."""
