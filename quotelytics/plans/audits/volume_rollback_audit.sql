-- The quotes whose cumulative volume fell below a level already reported that day.
WITH peaks AS (
    SELECT *, min({'rank': -volume, 'epoch_s': epoch_s, 'seq': seq})
              OVER (PARTITION BY code, trade_date ORDER BY epoch_s, seq) AS peak
    FROM @dated_quotes
    WHERE code <> '' AND volume IS NOT NULL
)
SELECT seq, trade_date, code, volume,
       -peak.rank AS peak_volume, peak.seq AS peak_seq, peak_volume - volume AS shortfall
FROM peaks
WHERE shortfall > 0
