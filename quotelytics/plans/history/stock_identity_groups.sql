-- The groups of codes that shared or handed-over names tie together.
WITH RECURSIVE carried AS (
    SELECT DISTINCT code, name FROM quotes WHERE code <> '' AND name <> ''
), reached AS (
    SELECT code, code AS member FROM carried
    UNION
    SELECT reached.code, other.code
    FROM reached JOIN carried AS own ON own.code = member JOIN carried AS other USING (name)
)
SELECT reached.code, min(member) AS group_code,
       count(DISTINCT member) AS code_count, count(DISTINCT name) AS name_count
FROM reached JOIN carried ON carried.code = member
GROUP BY reached.code
