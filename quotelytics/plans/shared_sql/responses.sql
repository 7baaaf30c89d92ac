-- Each distinct response of the quote service, with its outcome and its quote objects.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM quote_pages
)
SELECT round_no, page, epoch_s,
       DATE '1970-01-01' + CAST(floor((epoch_s + 28800) / 86400) AS INTEGER) AS trade_date,
       CASE WHEN body IS NULL THEN 'failed'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document, '$.data.list') = 'ARRAY' THEN 'listed'
            ELSE 'no_list' END AS outcome,
       list_filter(json_extract(document, '$.data.list[*]'), lambda j: json_type(j) = 'OBJECT')
           AS items
FROM documents
