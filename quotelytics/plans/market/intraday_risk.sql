-- Each stock's realized volatility, deepest fall and steepest rise per day.
WITH steps AS (
    SELECT *, lag(price) OVER stock_day AS previous,
           max(price) OVER stock_day AS peak, min(price) OVER stock_day AS trough
    FROM @priced_quotes
    WINDOW stock_day AS (PARTITION BY code, trade_date ORDER BY epoch_s, seq)
)
SELECT code, trade_date, count(*) AS quote_count,
       100 * sqrt(coalesce(sum(ln(price / previous) ** 2), 0)) AS volatility_pct,
       max((peak - price) / peak * 100) AS max_drawdown_pct,
       max((price - trough) / trough * 100) AS max_runup_pct
FROM steps
GROUP BY code, trade_date
