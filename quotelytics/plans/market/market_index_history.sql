-- A value-weighted index and an advance-decline line per market.
WITH days AS (
    SELECT market, trade_date,
           coalesce(sum(day_return * weight) / sum(weight), 0) AS return_pct,
           CAST(sum(sign(day_return)) AS BIGINT) AS net_advances
    FROM @stock_days
    GROUP BY market, trade_date
)
SELECT market, trade_date, return_pct,
       1000 * product(1 + return_pct / 100) OVER history AS index_level,
       net_advances,
       CAST(sum(net_advances) OVER history AS BIGINT) AS advance_decline
FROM days
WINDOW history AS (PARTITION BY market ORDER BY trade_date)
