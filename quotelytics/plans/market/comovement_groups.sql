-- The groups of stocks that strongly correlated daily returns chain together.
WITH RECURSIVE links AS (
    SELECT code, peer_code FROM @return_correlations WHERE correlation >= 0.9
), reached AS (
    SELECT DISTINCT code, code AS member FROM @priced_quotes
    UNION
    SELECT reached.code, peer_code FROM reached JOIN links ON links.code = member
)
SELECT code,
       (SELECT count(*) FROM links WHERE links.code = reached.code) AS link_count,
       min(member) AS group_code, count(*) AS group_size
FROM reached
GROUP BY code
