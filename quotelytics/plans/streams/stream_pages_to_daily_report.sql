-- The market report of an archive that was filled as pages landed equals that of a batch ingest.
SELECT trade_date, market, rise, const, fall, quote_count FROM @pages_to_daily_report
