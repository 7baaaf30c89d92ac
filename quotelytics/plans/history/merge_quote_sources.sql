-- Merge the history, the archive and both topics into one quote per stock and second.
WITH wrapped AS (
    WITH input_lines AS @envelopes
    SELECT * FROM @parsed_lines WHERE unreadable IS NULL
), offers AS (
    SELECT code, epoch_s, price, volume, 1 AS precedence, 'history' AS source FROM quotes
    UNION ALL SELECT code, epoch_s, price, volume, 2, 'archive' FROM @archived_quotes
    UNION ALL SELECT code, epoch_s, price, volume, 3, 'raw_topic' FROM @raw_quotes
    UNION ALL SELECT code, epoch_s, price, volume, 4, 'quote_topic' FROM wrapped
)
SELECT code, epoch_s, price, volume, source,
       CAST(count(DISTINCT source) OVER (PARTITION BY code, epoch_s) AS INTEGER) AS source_count
FROM offers
WHERE code <> '' AND isfinite(price) AND epoch_s <> 0
QUALIFY row_number() OVER (
    PARTITION BY code, epoch_s ORDER BY precedence, volume DESC NULLS LAST, price DESC) = 1
