"""Batch alert analyses: named queries and their reference SQL."""
