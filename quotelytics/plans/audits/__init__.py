"""Data quality: named queries and their reference SQL."""
