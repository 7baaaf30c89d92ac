-- One line per followed stock and day, with its return and its alerts.
WITH days AS (
    SELECT trade_date, name, count(*) AS quote_count,
           first(price ORDER BY epoch_s, seq) FILTER (isfinite(price)) AS first_price,
           last(price ORDER BY epoch_s, seq) FILTER (isfinite(price)) AS last_price
    FROM @dated_quotes
    WHERE name <> '' AND name IN (SELECT name FROM watchlist)
    GROUP BY trade_date, name
), fast AS (
    SELECT DATE '1970-01-01' + CAST(floor((window_start + 28800) / 86400) AS INTEGER) AS trade_date,
           name, count(*) AS alerts
    FROM @fast_change_backfill
    GROUP BY ALL
), trends AS (
    SELECT trade_date, name, count(*) AS alerts
    FROM @history_streaks
    WHERE move_count > 4 AND rate > 0.3
    GROUP BY ALL
), turnover AS (
    SELECT trade_date, name, max(rate) AS top_turnover_rate FROM @history_increments GROUP BY ALL
)
SELECT trade_date, name, quote_count,
       floor((last_price - first_price) / nullif(first_price, 0) * 100 * 1000 + 0.5) / 1000
           AS return_pct,
       coalesce(fast.alerts, 0) AS fast_change_count,
       coalesce(trends.alerts, 0) AS trend_alert_count,
       top_turnover_rate
FROM days
LEFT JOIN fast USING (trade_date, name)
LEFT JOIN trends USING (trade_date, name)
LEFT JOIN turnover USING (trade_date, name)
