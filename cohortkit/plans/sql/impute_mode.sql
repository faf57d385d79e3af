-- Distinct labelled persons with nulls in five coded features replaced by the
-- most frequent value (ties to the smallest).
WITH unknown AS (
    SELECT feature,
           list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                          lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))) AS codes
    FROM feature_dictionary
),
nulled AS (
    SELECT person_id,
           CASE WHEN isnan(CAST(age_coarse AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'age_coarse'),
                                   CASE WHEN CAST(age_coarse AS DOUBLE) = floor(CAST(age_coarse AS DOUBLE)) THEN CAST(CAST(age_coarse AS BIGINT) AS VARCHAR) ELSE CAST(age_coarse AS VARCHAR) END)
                THEN NULL ELSE CAST(age_coarse AS INTEGER) END AS age_coarse,
           CASE WHEN isnan(CAST(saver_score AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'saver_score'),
                                   CASE WHEN CAST(saver_score AS DOUBLE) = floor(CAST(saver_score AS DOUBLE)) THEN CAST(CAST(saver_score AS BIGINT) AS VARCHAR) ELSE CAST(saver_score AS VARCHAR) END)
                THEN NULL ELSE CAST(saver_score AS INTEGER) END AS saver_score,
           CASE WHEN isnan(CAST(life_phase AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'life_phase'),
                                   CASE WHEN CAST(life_phase AS DOUBLE) = floor(CAST(life_phase AS DOUBLE)) THEN CAST(CAST(life_phase AS BIGINT) AS VARCHAR) ELSE CAST(life_phase AS VARCHAR) END)
                THEN NULL ELSE CAST(life_phase AS INTEGER) END AS life_phase,
           CASE WHEN isnan(CAST(building_type AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'building_type'),
                                   CASE WHEN CAST(building_type AS DOUBLE) = floor(CAST(building_type AS DOUBLE)) THEN CAST(CAST(building_type AS BIGINT) AS VARCHAR) ELSE CAST(building_type AS VARCHAR) END)
                THEN NULL ELSE CAST(building_type AS INTEGER) END AS building_type,
           CASE WHEN isnan(CAST(online_affinity AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'online_affinity'),
                                   CASE WHEN CAST(online_affinity AS DOUBLE) = floor(CAST(online_affinity AS DOUBLE)) THEN CAST(CAST(online_affinity AS BIGINT) AS VARCHAR) ELSE CAST(online_affinity AS VARCHAR) END)
                THEN NULL ELSE CAST(online_affinity AS INTEGER) END AS online_affinity
    FROM (SELECT DISTINCT * FROM mailout_train)
)
SELECT person_id,
       coalesce(age_coarse, (SELECT age_coarse FROM nulled WHERE age_coarse IS NOT NULL GROUP BY age_coarse ORDER BY count(*) DESC, age_coarse LIMIT 1)) AS age_coarse,
       coalesce(saver_score, (SELECT saver_score FROM nulled WHERE saver_score IS NOT NULL GROUP BY saver_score ORDER BY count(*) DESC, saver_score LIMIT 1)) AS saver_score,
       coalesce(life_phase, (SELECT life_phase FROM nulled WHERE life_phase IS NOT NULL GROUP BY life_phase ORDER BY count(*) DESC, life_phase LIMIT 1)) AS life_phase,
       coalesce(building_type, (SELECT building_type FROM nulled WHERE building_type IS NOT NULL GROUP BY building_type ORDER BY count(*) DESC, building_type LIMIT 1)) AS building_type,
       coalesce(online_affinity, (SELECT online_affinity FROM nulled WHERE online_affinity IS NOT NULL GROUP BY online_affinity ORDER BY count(*) DESC, online_affinity LIMIT 1)) AS online_affinity
FROM nulled
