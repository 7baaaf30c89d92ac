-- Keep the board of the five largest jumps in turnover, and return its final state.
SELECT CAST(row_number() OVER (ORDER BY rate DESC, msg_offset) AS INTEGER) AS place,
       msg_offset, name, code, price, volume_delta, shares, rate
FROM @topic_increments
QUALIFY place <= 5
