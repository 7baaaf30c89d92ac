-- The quotes taken during collection hours, labelled by session.
SELECT seq, code, price, trade_date,
       strftime(make_timestamp((epoch_s + 28800) * 1000000), '%H:%M:%S') AS local_time,
       if(local_time < '11:30:00', 'morning', 'afternoon') AS session_name
FROM @dated_quotes
WHERE local_time < '11:30:00' OR (local_time >= '13:00:00' AND local_time < '15:31:00')
