-- One row per alert of the history, and per alert of input_quotes, which the including statement
-- defines.
SELECT name, code, 1 AS fast_changes, 0 AS proposed_fast_changes,
       0 AS trend_alerts, 0 AS proposed_trend_alerts
FROM @fast_change_backfill
UNION ALL SELECT name, code, 0, 1, 0, 0 FROM @fast_windows
UNION ALL SELECT name, code, 0, 0, 1, 0 FROM @trend_alerts_backfill
UNION ALL SELECT name, code, 0, 0, 0, 1 FROM @streak_states WHERE move_count > 4 AND rate > 0.3
