"""Market statistics: named queries and their reference SQL."""
