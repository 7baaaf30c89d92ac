-- Every state of the board of the five largest turnover increments.
WITH boards AS (
    SELECT seq AS trigger_seq,
           min({'rank': -rate, 'turn': turn, 'seq': seq, 'name': name, 'rate': rate}, 5)
               OVER (ORDER BY turn) AS board
    FROM @history_increments
), places AS (
    SELECT trigger_seq, generate_subscripts(board, 1) AS place, unnest(board) AS holder
    FROM boards
    WHERE list_contains(list_transform(board, lambda entry: entry.seq), trigger_seq)
)
SELECT trigger_seq, CAST(place AS INTEGER) AS place,
       holder.seq AS seq, holder.name AS name, holder.rate AS rate
FROM places
