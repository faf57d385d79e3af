-- Calendar features of the insertion date: day, quarter, month length,
-- period start and end flags and season (December-February is 0).
WITH parsed AS (
    SELECT person_id,
           CAST(strptime(inserted_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS d
    FROM population
)
SELECT person_id,
       CAST(day(d) AS INTEGER) AS day,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(day(last_day(d)) AS INTEGER) AS days_in_month,
       CAST(day(d) = 1 AS INTEGER) AS is_month_start,
       CAST(d = last_day(d) AS INTEGER) AS is_month_end,
       CAST(day(d) = 1 AND month(d) IN (1, 4, 7, 10) AS INTEGER) AS is_quarter_start,
       CAST(d = last_day(d) AND month(d) IN (3, 6, 9, 12) AS INTEGER) AS is_quarter_end,
       CAST(day(d) = 1 AND month(d) = 1 AS INTEGER) AS is_year_start,
       CAST(day(d) = 31 AND month(d) = 12 AS INTEGER) AS is_year_end,
       CAST(CASE WHEN month(d) IN (12, 1, 2) THEN 0 WHEN month(d) IN (3, 4, 5) THEN 1
                 WHEN month(d) IN (6, 7, 8) THEN 2 WHEN month(d) IN (9, 10, 11) THEN 3 END
            AS INTEGER) AS season
FROM parsed
