-- Each crawl round's quotes before and after de-duplication, and whether it finished.
WITH kept AS (SELECT trade_date, round_no, count(*) AS quotes FROM @round_snapshots GROUP BY ALL)
SELECT trade_date, round_no,
       count(*) AS page_count,
       CAST(coalesce(sum(len(items)), 0) AS BIGINT) AS quote_count,
       coalesce(any_value(kept.quotes), 0) AS kept_count,
       bool_or(outcome = 'no_list') AS finished,
       max(epoch_s) - min(epoch_s) AS duration_s
FROM @responses LEFT JOIN kept USING (trade_date, round_no)
GROUP BY trade_date, round_no
