-- Shares and money traded by day and market, with subtotals.
WITH closes AS (
    SELECT *
    FROM @dated_quotes
    WHERE code <> '' AND volume IS NOT NULL AND isfinite(amount)
    QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY epoch_s DESC, seq DESC) = 1
)
SELECT coalesce(CAST(trade_date AS VARCHAR), 'ALL') AS period, coalesce(market, 'ALL') AS market,
       count(DISTINCT code) AS stock_count, count(*) AS stock_day_count,
       CAST(sum(volume) AS BIGINT) AS volume, sum(amount) AS amount
FROM closes
GROUP BY CUBE (trade_date, closes.market)
HAVING count(*) > 0
