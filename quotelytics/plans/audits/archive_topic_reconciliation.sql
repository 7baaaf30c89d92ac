-- Whether the archive and the raw topic received the same lines, per stock and day.
WITH archived AS (
    SELECT DISTINCT quote_date, code, epoch_s, bare_line, 1 AS hit FROM @archived_quotes
), sent AS (
    SELECT DISTINCT quote_date, code, epoch_s, bare_line, 1 AS hit FROM @raw_quotes
)
SELECT quote_date AS trade_date, code,
       count(*) FILTER (archived.hit = sent.hit) AS in_both,
       count(*) FILTER (sent.hit IS NULL) AS archive_only,
       count(*) FILTER (archived.hit IS NULL) AS topic_only
FROM archived FULL JOIN sent USING (quote_date, code, epoch_s, bare_line)
WHERE code IS NOT NULL AND epoch_s <> 0
GROUP BY ALL
