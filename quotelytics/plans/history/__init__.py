"""Quote history maintenance: named queries and their reference SQL."""
