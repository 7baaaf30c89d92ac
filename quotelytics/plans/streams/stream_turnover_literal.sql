-- Turnover rates and final places with the legacy quirks, for comparison during a migration.
WITH steps AS (
    SELECT *,
           row_number() OVER stock AS quote_no,
           trunc(first_value(volume / turnover_rate) OVER stock) * 100 AS shares,
           if(quote_no = 3, first_value(volume) OVER stock, lag(volume) OVER stock) AS base
    FROM @valid_messages
    WHERE volume IS NOT NULL AND turnover_rate <> 0
    WINDOW stock AS (PARTITION BY name ORDER BY msg_offset)
), rates AS (
    SELECT msg_offset, name, code, price,
           CASE WHEN quote_no = 1 THEN turnover_rate
                WHEN quote_no > 2
                THEN floor((volume - base) / nullif(shares, 0) * 100 * 100 + 0.5) / 100 END AS rate
    FROM steps
    WHERE rate NOT IN (0, -1)
)
SELECT *, CASE WHEN row_number() OVER board <= 5 THEN CAST(row_number() OVER board
           AS INTEGER) END AS place
FROM rates
WINDOW board AS (ORDER BY rate DESC, msg_offset)
