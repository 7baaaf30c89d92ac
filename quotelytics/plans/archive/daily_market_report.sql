-- Publish each market's daily counts of rising, flat and falling stocks from the archive.
SELECT * EXCLUDE (line_count) FROM @stream_archive_breadth
