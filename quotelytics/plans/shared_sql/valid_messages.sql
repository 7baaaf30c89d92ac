-- The messages that reach the stream analyses.
WITH input_lines AS @envelopes
SELECT *, quote_date AS trade_date FROM @parsed_lines WHERE invalid IS NULL
