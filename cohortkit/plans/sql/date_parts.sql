-- Insertion timestamp text parsed without zone, with its year and month.
WITH parsed AS (
    SELECT person_id, CAST(strptime(inserted_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts
    FROM population
)
SELECT person_id, ts AS inserted_ts,
       CAST(year(ts) AS INTEGER) AS inserted_year,
       CAST(month(ts) AS INTEGER) AS inserted_month
FROM parsed
