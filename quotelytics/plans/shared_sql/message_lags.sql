-- How far each valid message trails the newest one before it.
SELECT *,
       max(epoch_s) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - epoch_s AS lag_s
FROM @valid_messages
