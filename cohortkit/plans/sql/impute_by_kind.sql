-- Population nulls filled by level: median for the numeric household features,
-- most frequent value (ties to the smallest) for the coded ones.
WITH unknown AS (
    SELECT feature,
           list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                          lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))) AS codes
    FROM feature_dictionary
),
nulled AS (
    SELECT person_id,
           CASE WHEN isnan(CAST(households_active AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'households_active'),
                                   CASE WHEN CAST(households_active AS DOUBLE) = floor(CAST(households_active AS DOUBLE)) THEN CAST(CAST(households_active AS BIGINT) AS VARCHAR) ELSE CAST(households_active AS VARCHAR) END)
                THEN NULL ELSE CAST(households_active AS DOUBLE) END AS households_active,
           CASE WHEN isnan(CAST(children AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'children'),
                                   CASE WHEN CAST(children AS DOUBLE) = floor(CAST(children AS DOUBLE)) THEN CAST(CAST(children AS BIGINT) AS VARCHAR) ELSE CAST(children AS VARCHAR) END)
                THEN NULL ELSE CAST(children AS DOUBLE) END AS children,
           CASE WHEN isnan(CAST(age_coarse AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'age_coarse'),
                                   CASE WHEN CAST(age_coarse AS DOUBLE) = floor(CAST(age_coarse AS DOUBLE)) THEN CAST(CAST(age_coarse AS BIGINT) AS VARCHAR) ELSE CAST(age_coarse AS VARCHAR) END)
                THEN NULL ELSE CAST(age_coarse AS DOUBLE) END AS age_coarse,
           CASE WHEN isnan(CAST(saver_score AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'saver_score'),
                                   CASE WHEN CAST(saver_score AS DOUBLE) = floor(CAST(saver_score AS DOUBLE)) THEN CAST(CAST(saver_score AS BIGINT) AS VARCHAR) ELSE CAST(saver_score AS VARCHAR) END)
                THEN NULL ELSE CAST(saver_score AS DOUBLE) END AS saver_score,
           CASE WHEN isnan(CAST(life_phase AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'life_phase'),
                                   CASE WHEN CAST(life_phase AS DOUBLE) = floor(CAST(life_phase AS DOUBLE)) THEN CAST(CAST(life_phase AS BIGINT) AS VARCHAR) ELSE CAST(life_phase AS VARCHAR) END)
                THEN NULL ELSE CAST(life_phase AS DOUBLE) END AS life_phase
    FROM population
)
SELECT person_id,
       coalesce(households_active, (SELECT quantile_cont(households_active, 0.5) FROM nulled)) AS households_active,
       coalesce(children, (SELECT quantile_cont(children, 0.5) FROM nulled)) AS children,
       coalesce(age_coarse, (SELECT age_coarse FROM nulled WHERE age_coarse IS NOT NULL GROUP BY age_coarse ORDER BY count(*) DESC, age_coarse LIMIT 1)) AS age_coarse,
       coalesce(saver_score, (SELECT saver_score FROM nulled WHERE saver_score IS NOT NULL GROUP BY saver_score ORDER BY count(*) DESC, saver_score LIMIT 1)) AS saver_score,
       coalesce(life_phase, (SELECT life_phase FROM nulled WHERE life_phase IS NOT NULL GROUP BY life_phase ORDER BY count(*) DESC, life_phase LIMIT 1)) AS life_phase
FROM nulled
