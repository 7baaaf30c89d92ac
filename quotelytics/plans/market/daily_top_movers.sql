-- Each market's five biggest gainers and losers per day.
WITH movers AS (
    SELECT *, floor(day_return * 1000 + 0.5) / 1000 AS return_pct,
           if(return_pct > 0, 'gainer', 'loser') AS side
    FROM @stock_days
    WHERE return_pct <> 0
)
SELECT trade_date, market, side,
       CAST(row_number() OVER (PARTITION BY trade_date, market, side
                               ORDER BY abs(return_pct) DESC, code) AS INTEGER) AS place,
       code, last_name AS name, return_pct
FROM movers
QUALIFY place <= 5
