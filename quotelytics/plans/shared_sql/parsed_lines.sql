-- The typed fields of input_lines, which the including statement defines, and what is wrong with
-- each line: `unreadable` for any use, `invalid` for the alert analyses.
WITH split AS (
    SELECT *,
           replace(replace(line, chr(13), ''), chr(10), '') AS bare_line,
           list_transform(
               regexp_extract_all(',' || bare_line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
               lambda f: CASE WHEN starts_with(f, '"')
                   THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                        || regexp_extract(f, '^"((?:[^"]|"")*)"?(.*)$', 2)
                   ELSE f END) AS fields
    FROM input_lines
), typed AS (
    SELECT *,
           list_transform(fields, lambda f:
               CASE WHEN regexp_full_match(f, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                         AND isfinite(TRY_CAST(f AS DOUBLE))
                    THEN TRY_CAST(f AS DOUBLE) END) AS numbers,
           CASE WHEN regexp_full_match(fields[13], '[0-9]{1,10}')
                THEN TRY_CAST(fields[13] AS BIGINT) END AS epoch_s
    FROM split
)
SELECT * EXCLUDE (fields, numbers),
       nullif(fields[1], '') AS name, nullif(fields[2], '') AS code,
       numbers[3] AS price, numbers[4] AS chg, numbers[5] AS pct_chg, numbers[6] AS ytd_pct,
       TRY_CAST(trunc(numbers[7]) AS BIGINT) AS volume, numbers[8] AS amount,
       numbers[9] AS turnover_rate, numbers[10] AS pe_ttm, numbers[11] AS dividend_yield,
       numbers[12] AS market_cap,
       DATE '1970-01-01' + CAST((epoch_s + 28800) // 86400 AS INTEGER) AS quote_date,
       CASE WHEN line IS NULL THEN 'no_line'
            WHEN len(fields) <> 13 THEN 'field_count'
            WHEN numbers[3] IS NULL THEN 'bad_price'
            WHEN epoch_s IS NULL THEN 'bad_time' END AS unreadable,
       CASE WHEN unreadable IS NOT NULL THEN unreadable
            WHEN epoch_s = 0 THEN 'zero_time'
            WHEN list_contains(fields, '') THEN 'empty_field' END AS invalid
FROM typed
