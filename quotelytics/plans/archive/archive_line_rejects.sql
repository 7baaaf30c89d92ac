-- Quarantine the archived lines that cannot be loaded, each with its reason.
SELECT file_path, line_no,
       CASE WHEN trade_date IS NULL THEN 'bad_path'
            WHEN bare_line = '' THEN 'blank'
            ELSE unreadable END AS reason,
       line
FROM @archive_files
WHERE reason IS NOT NULL
