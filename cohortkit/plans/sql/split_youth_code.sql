-- Youth-decade code split into decade and movement after nulling its unknown codes.
WITH unknown AS (
    SELECT feature,
           list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                          lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))) AS codes
    FROM feature_dictionary
), coded AS (
    SELECT person_id,
           CASE WHEN list_contains((SELECT codes FROM unknown WHERE feature = 'youth_code'),
                                   CAST(youth_code AS VARCHAR))
                THEN NULL ELSE youth_code END AS y
    FROM population
)
SELECT person_id,
       CAST(CASE WHEN y BETWEEN 1 AND 2 THEN 0 WHEN y BETWEEN 3 AND 4 THEN 1
                 WHEN y BETWEEN 5 AND 7 THEN 2 WHEN y BETWEEN 8 AND 9 THEN 3
                 WHEN y BETWEEN 10 AND 13 THEN 4 WHEN y BETWEEN 14 AND 15 THEN 5 END
            AS DOUBLE) AS youth_code_split_decade,
       CAST(CASE WHEN y IN (1, 3, 5, 8, 10, 12, 14) THEN 0
                 WHEN y IN (2, 4, 6, 7, 9, 11, 13, 15) THEN 1
                 ELSE y END AS DOUBLE) AS youth_code_split_movement
FROM coded
