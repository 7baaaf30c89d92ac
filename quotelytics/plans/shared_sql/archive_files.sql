-- Every archived line, parsed. trade_date is null unless its file is a snapshot file.
WITH input_lines AS (
    SELECT *,
           TRY_CAST(regexp_extract(file_path, '_([0-9]+)th', 1) AS BIGINT) AS round_no,
           CASE WHEN regexp_full_match(file_path,
               '\d{4}-\d\d-\d\d/stock_.{10}_[1-9]\d{0,17}th\.txt')
                     AND file_path[1:10] = file_path[18:27]
                THEN TRY_CAST(file_path[1:10] AS DATE) END AS trade_date
    FROM snapshot_lines
)
SELECT * FROM @parsed_lines
