-- What each fifth of the stocks, sorted daily by each of four values, earns by the next close.
WITH closes AS (
    SELECT * FROM @priced_quotes
    QUALIFY row_number() OVER (PARTITION BY trade_date, code ORDER BY epoch_s DESC, seq DESC) = 1
), calendar AS (
    SELECT trade_date, lead(trade_date) OVER (ORDER BY trade_date) AS next_date
    FROM (SELECT DISTINCT trade_date FROM closes)
), screened AS (
    SELECT own.trade_date, own.code,
           coalesce((later.price - own.price) / own.price * 100, 0) AS earned,
           unnest(['earnings_yield', 'dividend_yield', 'market_cap', 'ytd_pct']) AS screen,
           unnest([1 / nullif(own.pe_ttm, 0), own.dividend_yield, own.market_cap, own.ytd_pct])
               AS value
    FROM closes AS own
    JOIN calendar USING (trade_date)
    LEFT JOIN closes AS later ON later.code = own.code AND later.trade_date = next_date
    WHERE next_date IS NOT NULL
), ranked AS (
    SELECT *, 5 * (row_number() OVER (PARTITION BY screen, trade_date ORDER BY value, code) - 1)
                  // count(*) OVER (PARTITION BY screen, trade_date) + 1 AS quintile
    FROM screened
    WHERE isfinite(value)
)
SELECT screen, trade_date, CAST(quintile AS INTEGER) AS quintile,
       count(*) AS stock_count, avg(earned) AS return_pct,
       product(1 + avg(earned) / 100) OVER (PARTITION BY screen, quintile ORDER BY trade_date)
           AS growth
FROM ranked
GROUP BY screen, trade_date, quintile
