-- Each stock's daily return fitted against that of all other stocks.
WITH days AS @stock_days, benchmarked AS (
    SELECT own.code, own.day_return, avg(other.day_return ORDER BY other.day_return) AS benchmark
    FROM days AS own JOIN days AS other
        ON own.trade_date = other.trade_date AND own.code <> other.code
    GROUP BY own.code, own.trade_date, own.day_return
)
SELECT code, count(*) AS day_count,
       round(regr_slope(day_return, benchmark), 6) AS beta,
       round(regr_intercept(day_return, benchmark), 6) AS alpha,
       CASE WHEN min(day_return) < max(day_return)
            THEN round(corr(day_return, benchmark) ** 2, 6) END AS r_squared
FROM benchmarked
GROUP BY code
HAVING day_count >= 5 AND min(benchmark) < max(benchmark)
