"""Batch and streaming analytics for stock quotes on Apache Spark."""

__version__ = "0.1.0"
