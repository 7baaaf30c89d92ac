"""Landing zone pages and the snapshot archive: named queries and their reference SQL."""
