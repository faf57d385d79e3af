-- All four mixed features replaced by their split parts in one pass: youth
-- decade and movement, wealth and life-stage digits, life-phase family, age and
-- income parts, and the insertion year and month as doubles.
WITH unknown AS (
    SELECT feature,
           list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                          lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))) AS codes
    FROM feature_dictionary
),
coded AS (
    SELECT person_id,
           CASE WHEN list_contains((SELECT codes FROM unknown WHERE feature = 'youth_code'), CAST(youth_code AS VARCHAR))
                THEN NULL ELSE youth_code END AS y,
           CASE WHEN list_contains((SELECT codes FROM unknown WHERE feature = 'wealth_stage'), wealth_stage)
                THEN NULL ELSE CAST(wealth_stage AS DOUBLE) END AS w,
           CASE WHEN list_contains((SELECT codes FROM unknown WHERE feature = 'life_phase'), CAST(life_phase AS VARCHAR))
                THEN NULL ELSE life_phase END AS p,
           CAST(strptime(inserted_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts
    FROM population
)
SELECT person_id,
       CAST(CASE WHEN y BETWEEN 1 AND 2 THEN 0 WHEN y BETWEEN 3 AND 4 THEN 1
                 WHEN y BETWEEN 5 AND 7 THEN 2 WHEN y BETWEEN 8 AND 9 THEN 3
                 WHEN y BETWEEN 10 AND 13 THEN 4 WHEN y BETWEEN 14 AND 15 THEN 5 END
            AS DOUBLE) AS youth_code_split_decade,
       CAST(CASE WHEN y IN (1, 3, 5, 8, 10, 12, 14) THEN 0
                 WHEN y IN (2, 4, 6, 7, 9, 11, 13, 15) THEN 1
                 ELSE y END AS DOUBLE) AS youth_code_split_movement,
       floor(w / 10) AS wealth_stage_split_wealth,
       ((w % 10) + 10) % 10 AS wealth_stage_split_life_stage,
       CAST(CASE WHEN p BETWEEN 1 AND 3 THEN 0 WHEN p IN (4, 5) THEN 1 WHEN p = 6 THEN 2
                 WHEN p = 7 THEN 3 WHEN p = 8 THEN 4 WHEN p BETWEEN 9 AND 12 THEN 5 END
            AS DOUBLE) AS life_phase_split_family,
       CAST(CASE WHEN p IN (1, 9, 11) THEN 0 WHEN p IN (2, 4, 10, 12) THEN 1 END
            AS DOUBLE) AS life_phase_split_age,
       CAST(CASE WHEN p IN (1, 2, 4, 7, 9, 10) THEN 0 WHEN p IN (3, 5, 8, 11, 12) THEN 1 END
            AS DOUBLE) AS life_phase_split_income,
       CAST(year(ts) AS DOUBLE) AS inserted_year,
       CAST(month(ts) AS DOUBLE) AS inserted_month
FROM coded
