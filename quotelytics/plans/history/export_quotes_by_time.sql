-- Export the whole history in one time order, and read it back.
SELECT row_number() OVER (ORDER BY epoch_s, seq) AS sort_no, * FROM quotes
