-- Each sustained trend once, with its start, first alert and end.
SELECT arg_min(seq, turn) AS start_seq, name, direction, min(epoch_s) AS start_s,
       min(epoch_s) FILTER (alerts) AS first_alert_s, max(epoch_s) AS end_s,
       count(*) FILTER (alerts) AS alert_count,
       arg_max(move_count, turn) AS move_count, arg_max(rate, turn) AS rate
FROM (SELECT *, move_count > 4 AND rate > 0.3 AS alerts FROM @history_streaks)
GROUP BY name, streak_no, direction
HAVING bool_or(alerts)
