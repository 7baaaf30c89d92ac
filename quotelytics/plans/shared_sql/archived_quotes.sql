-- The readable lines of snapshot files.
SELECT * FROM @archive_files WHERE trade_date IS NOT NULL AND unreadable IS NULL
