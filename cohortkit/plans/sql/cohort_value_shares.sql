-- Share of each value of five coded features among a cohort's non-null rows,
-- population and distinct customer rows side by side.
WITH unknown AS (
    SELECT feature,
           list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                          lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))) AS codes
    FROM feature_dictionary
),
pop AS (
    SELECT person_id, 'population' AS cohort,
           CASE WHEN isnan(CAST(age_coarse AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'age_coarse'),
                                   CASE WHEN CAST(age_coarse AS DOUBLE) = floor(CAST(age_coarse AS DOUBLE)) THEN CAST(CAST(age_coarse AS BIGINT) AS VARCHAR) ELSE CAST(age_coarse AS VARCHAR) END)
                THEN NULL ELSE CAST(age_coarse AS DOUBLE) END AS age_coarse,
           CASE WHEN isnan(CAST(life_phase AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'life_phase'),
                                   CASE WHEN CAST(life_phase AS DOUBLE) = floor(CAST(life_phase AS DOUBLE)) THEN CAST(CAST(life_phase AS BIGINT) AS VARCHAR) ELSE CAST(life_phase AS VARCHAR) END)
                THEN NULL ELSE CAST(life_phase AS DOUBLE) END AS life_phase,
           CASE WHEN isnan(CAST(youth_code AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'youth_code'),
                                   CASE WHEN CAST(youth_code AS DOUBLE) = floor(CAST(youth_code AS DOUBLE)) THEN CAST(CAST(youth_code AS BIGINT) AS VARCHAR) ELSE CAST(youth_code AS VARCHAR) END)
                THEN NULL ELSE CAST(youth_code AS DOUBLE) END AS youth_code,
           CASE WHEN isnan(CAST(saver_score AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'saver_score'),
                                   CASE WHEN CAST(saver_score AS DOUBLE) = floor(CAST(saver_score AS DOUBLE)) THEN CAST(CAST(saver_score AS BIGINT) AS VARCHAR) ELSE CAST(saver_score AS VARCHAR) END)
                THEN NULL ELSE CAST(saver_score AS DOUBLE) END AS saver_score,
           CASE WHEN isnan(CAST(children AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'children'),
                                   CASE WHEN CAST(children AS DOUBLE) = floor(CAST(children AS DOUBLE)) THEN CAST(CAST(children AS BIGINT) AS VARCHAR) ELSE CAST(children AS VARCHAR) END)
                THEN NULL ELSE CAST(children AS DOUBLE) END AS children
    FROM population
),
cust AS (
    SELECT person_id, 'customer_base' AS cohort,
           CASE WHEN isnan(CAST(age_coarse AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'age_coarse'),
                                   CASE WHEN CAST(age_coarse AS DOUBLE) = floor(CAST(age_coarse AS DOUBLE)) THEN CAST(CAST(age_coarse AS BIGINT) AS VARCHAR) ELSE CAST(age_coarse AS VARCHAR) END)
                THEN NULL ELSE CAST(age_coarse AS DOUBLE) END AS age_coarse,
           CASE WHEN isnan(CAST(life_phase AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'life_phase'),
                                   CASE WHEN CAST(life_phase AS DOUBLE) = floor(CAST(life_phase AS DOUBLE)) THEN CAST(CAST(life_phase AS BIGINT) AS VARCHAR) ELSE CAST(life_phase AS VARCHAR) END)
                THEN NULL ELSE CAST(life_phase AS DOUBLE) END AS life_phase,
           CASE WHEN isnan(CAST(youth_code AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'youth_code'),
                                   CASE WHEN CAST(youth_code AS DOUBLE) = floor(CAST(youth_code AS DOUBLE)) THEN CAST(CAST(youth_code AS BIGINT) AS VARCHAR) ELSE CAST(youth_code AS VARCHAR) END)
                THEN NULL ELSE CAST(youth_code AS DOUBLE) END AS youth_code,
           CASE WHEN isnan(CAST(saver_score AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'saver_score'),
                                   CASE WHEN CAST(saver_score AS DOUBLE) = floor(CAST(saver_score AS DOUBLE)) THEN CAST(CAST(saver_score AS BIGINT) AS VARCHAR) ELSE CAST(saver_score AS VARCHAR) END)
                THEN NULL ELSE CAST(saver_score AS DOUBLE) END AS saver_score,
           CASE WHEN isnan(CAST(children AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'children'),
                                   CASE WHEN CAST(children AS DOUBLE) = floor(CAST(children AS DOUBLE)) THEN CAST(CAST(children AS BIGINT) AS VARCHAR) ELSE CAST(children AS VARCHAR) END)
                THEN NULL ELSE CAST(children AS DOUBLE) END AS children
    FROM (SELECT DISTINCT * FROM customer_base)
),
long AS (
    SELECT cohort, feature, x FROM (SELECT * FROM pop UNION ALL SELECT * FROM cust)
    UNPIVOT (x FOR feature IN (age_coarse, life_phase, youth_code, saver_score, children))
)
SELECT cohort, feature, x AS value,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort, feature) AS share
FROM long GROUP BY cohort, feature, x
