-- Coarse life-phase code split into family type, age and income parts after
-- nulling its unknown codes; codes outside the stated sets give null.
WITH unknown AS (
    SELECT feature,
           list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                          lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))) AS codes
    FROM feature_dictionary
), coded AS (
    SELECT person_id,
           CASE WHEN list_contains((SELECT codes FROM unknown WHERE feature = 'life_phase'),
                                   CAST(life_phase AS VARCHAR))
                THEN NULL ELSE life_phase END AS p
    FROM population
)
SELECT person_id,
       CAST(CASE WHEN p BETWEEN 1 AND 3 THEN 0 WHEN p IN (4, 5) THEN 1 WHEN p = 6 THEN 2
                 WHEN p = 7 THEN 3 WHEN p = 8 THEN 4 WHEN p BETWEEN 9 AND 12 THEN 5 END
            AS DOUBLE) AS life_phase_split_family,
       CAST(CASE WHEN p IN (1, 9, 11) THEN 0 WHEN p IN (2, 4, 10, 12) THEN 1 END
            AS DOUBLE) AS life_phase_split_age,
       CAST(CASE WHEN p IN (1, 2, 4, 7, 9, 10) THEN 0 WHEN p IN (3, 5, 8, 11, 12) THEN 1 END
            AS DOUBLE) AS life_phase_split_income
FROM coded
