-- The silences of more than 30 seconds, of all stocks at once, within trading hours.
-- Every second of a session belongs to the stretch that began at the last quote, or at the open.
WITH days AS (
    SELECT DISTINCT trade_date, CAST(epoch(trade_date) AS BIGINT) - 28800 AS midnight
    FROM @dated_quotes
), seconds AS (
    SELECT trade_date, session_name, unnest(range(midnight + opens, midnight + closes)) AS moment
    FROM days, (VALUES ('morning', 34200, 41400), ('afternoon', 46800, 54000))
        AS sessions (session_name, opens, closes)
), stretches AS (
    SELECT seconds.*, count(epoch_s) OVER (ORDER BY moment) AS stretch
    FROM seconds LEFT JOIN (SELECT DISTINCT epoch_s FROM quotes) ON epoch_s = moment
)
SELECT trade_date, session_name,
       min(moment) AS start_s, max(moment) + 1 AS end_s, count(*) AS silence_s
FROM stretches
GROUP BY trade_date, session_name, stretch
HAVING silence_s > 30
