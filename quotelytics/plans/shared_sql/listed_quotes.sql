-- One row per quote object in a response.
WITH objects AS (
    SELECT trade_date, round_no, page, epoch_s,
           unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM @responses
), typed AS (
    SELECT *,
           list_transform(
               json_extract_string(item, ['current', 'chg', 'percent', 'current_year_percent',
                   'volume', 'amount', 'turnover_rate', 'pe_ttm', 'dividend_yield',
                       'market_capital']),
               lambda f: CASE WHEN regexp_full_match(f, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                                   AND isfinite(TRY_CAST(f AS DOUBLE))
                              THEN TRY_CAST(f AS DOUBLE) END) AS numbers
    FROM objects
)
SELECT trade_date, round_no,
       nullif(item ->> 'name', '') AS name, nullif(item ->> 'symbol', '') AS code,
       numbers[1] AS price, numbers[2] AS chg, numbers[3] AS pct_chg, numbers[4] AS ytd_pct,
       TRY_CAST(trunc(numbers[5]) AS BIGINT) AS volume, numbers[6] AS amount,
       numbers[7] AS turnover_rate, numbers[8] AS pe_ttm, numbers[9] AS dividend_yield,
       numbers[10] AS market_cap, epoch_s, page, item_no
FROM typed
