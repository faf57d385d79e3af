-- Lifestyle code replaced by its rank in descending population frequency,
-- ties by code in binary order, from 0; null code gives null.
WITH counts AS (
    SELECT lifestyle_code AS code, count(*) AS n
    FROM population WHERE lifestyle_code IS NOT NULL GROUP BY lifestyle_code
), ranked AS (
    SELECT code, CAST(row_number() OVER (ORDER BY n DESC, code) - 1 AS INTEGER) AS r
    FROM counts
)
SELECT p.person_id, r.r AS lifestyle_rank
FROM population p LEFT JOIN ranked r ON p.lifestyle_code = r.code
