-- Send the archived lines to a topic in file order, and read the messages back.
SELECT trade_date,
       row_number() OVER (PARTITION BY trade_date ORDER BY round_no, line_no) AS send_no,
       round_no, line_no, 'key' AS msg_key, line || chr(10) AS payload,
       CAST(json_object('value', payload) AS VARCHAR) AS envelope
FROM @archive_files
WHERE trade_date IS NOT NULL
