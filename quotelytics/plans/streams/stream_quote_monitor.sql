-- Run all three analyses together, stop halfway, resume, and summarize what each wrote.
WITH results AS (
    SELECT 'fast_change' AS analysis, stock_name AS name, rate FROM @stream_fast_change_alerts
    UNION ALL SELECT 'trend', name, rate FROM @stream_trend_alerts
    UNION ALL SELECT 'turnover', name, rate FROM @stream_turnover_leaderboard
)
SELECT analysis, name, count(*) AS result_count, max(rate) AS max_rate FROM results GROUP BY ALL
