-- Each stock's spells of continuous quoting, ended by a silence of more than a minute.
WITH marked AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY code ORDER BY epoch_s) > 60 AS resumes
    FROM @valid_messages
), spells AS (
    SELECT *,
           count(*) FILTER (resumes) OVER (PARTITION BY code ORDER BY epoch_s) AS spell FROM marked
)
SELECT code, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS quote_count,
       max(price) AS high, min(price) AS low
FROM spells
GROUP BY code, spell
