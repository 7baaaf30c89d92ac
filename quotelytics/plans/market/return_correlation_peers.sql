-- For each stock, the five others whose daily returns are most like its own.
SELECT code,
       CAST(row_number() OVER (PARTITION BY code ORDER BY correlation DESC, peer_code) AS INTEGER)
           AS place,
       peer_code, shared_days, correlation
FROM @return_correlations
QUALIFY place <= 5
