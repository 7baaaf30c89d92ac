-- Each code's successive names, with validity periods.
WITH marked AS (
    SELECT *,
           name IS DISTINCT FROM lag(name) OVER (PARTITION BY code ORDER BY epoch_s, seq) AS renamed
    FROM @dated_quotes
    WHERE code <> '' AND name <> ''
), runs AS (
    SELECT *, count(*) FILTER (renamed) OVER (PARTITION BY code ORDER BY epoch_s, seq) AS version_no
    FROM marked
)
SELECT code, version_no, name,
       min(epoch_s) AS valid_from_s,
       lead(min(epoch_s)) OVER (PARTITION BY code ORDER BY version_no) AS valid_to_s,
       count(*) AS quote_count
FROM runs
GROUP BY code, version_no, name
