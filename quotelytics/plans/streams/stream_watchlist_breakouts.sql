-- Alert once a day when a followed stock leaves the range of its last stored day.
WITH ranges AS (
    SELECT code, arg_max(high, trade_date) AS high, arg_max(low, trade_date) AS low
    FROM @stock_days
    GROUP BY code
)
SELECT trade_date, code, if(price > high, 'above', 'below') AS side, msg_offset, name, price,
       if(price > high, high, low) AS bound
FROM @valid_messages JOIN ranges USING (code)
WHERE name IN (SELECT name FROM watchlist) AND price > 0 AND price NOT BETWEEN low AND high
QUALIFY row_number() OVER (PARTITION BY trade_date, code, side ORDER BY msg_offset) = 1
