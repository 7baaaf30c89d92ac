-- The windows in which three or more stocks, a fifth of their market or more, alert the same way.
WITH alerts AS (
    SELECT substr(code, 1, 2) AS market, window_start, state,
           DATE '1970-01-01' + CAST(floor((window_start + 28800) / 86400) AS INTEGER) AS trade_date,
           count(*) AS alert_count, max(rate) AS peak_rate
    FROM @history_windows
    WHERE rate > 0.25
    GROUP BY ALL
), markets AS (
    SELECT trade_date, market, count(DISTINCT name) AS stock_count
    FROM @complete_quotes
    GROUP BY ALL
)
SELECT market, window_start, state, alert_count, stock_count, peak_rate
FROM alerts JOIN markets USING (trade_date, market)
WHERE alert_count >= 3 AND alert_count / stock_count >= 0.2
