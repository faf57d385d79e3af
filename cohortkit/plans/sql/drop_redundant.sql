-- Value shares of the fine and coarse age codes in population; the fine one is dropped.
WITH unknown AS (
    SELECT feature,
           list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                          lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))) AS codes
    FROM feature_dictionary
),
nulled AS (
    SELECT person_id,
           CASE WHEN isnan(CAST(age_fine AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'age_fine'),
                                   CASE WHEN CAST(age_fine AS DOUBLE) = floor(CAST(age_fine AS DOUBLE)) THEN CAST(CAST(age_fine AS BIGINT) AS VARCHAR) ELSE CAST(age_fine AS VARCHAR) END)
                THEN NULL ELSE CAST(age_fine AS DOUBLE) END AS age_fine,
           CASE WHEN isnan(CAST(age_coarse AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'age_coarse'),
                                   CASE WHEN CAST(age_coarse AS DOUBLE) = floor(CAST(age_coarse AS DOUBLE)) THEN CAST(CAST(age_coarse AS BIGINT) AS VARCHAR) ELSE CAST(age_coarse AS VARCHAR) END)
                THEN NULL ELSE CAST(age_coarse AS DOUBLE) END AS age_coarse
    FROM population
),
long AS (SELECT feature, x FROM nulled UNPIVOT (x FOR feature IN (age_fine, age_coarse)))
SELECT feature, x AS value,
       count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share,
       feature = 'age_fine' AS dropped
FROM long GROUP BY feature, x
