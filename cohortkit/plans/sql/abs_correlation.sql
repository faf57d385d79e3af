-- Absolute Pearson correlation of every ordered pair of the five clipped
-- numeric features over population rows with all five present.
WITH unknown AS (
    SELECT feature,
           list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                          lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))) AS codes
    FROM feature_dictionary
),
pop_nulled AS (
    SELECT person_id,
           CASE WHEN isnan(CAST(households_active AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'households_active'),
                                   CASE WHEN CAST(households_active AS DOUBLE) = floor(CAST(households_active AS DOUBLE)) THEN CAST(CAST(households_active AS BIGINT) AS VARCHAR) ELSE CAST(households_active AS VARCHAR) END)
                THEN NULL ELSE CAST(households_active AS DOUBLE) END AS households_active,
           CASE WHEN isnan(CAST(households_stat AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'households_stat'),
                                   CASE WHEN CAST(households_stat AS DOUBLE) = floor(CAST(households_stat AS DOUBLE)) THEN CAST(CAST(households_stat AS BIGINT) AS VARCHAR) ELSE CAST(households_stat AS VARCHAR) END)
                THEN NULL ELSE CAST(households_stat AS DOUBLE) END AS households_stat,
           CASE WHEN isnan(CAST(persons_in_household AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'persons_in_household'),
                                   CASE WHEN CAST(persons_in_household AS DOUBLE) = floor(CAST(persons_in_household AS DOUBLE)) THEN CAST(CAST(persons_in_household AS BIGINT) AS VARCHAR) ELSE CAST(persons_in_household AS VARCHAR) END)
                THEN NULL ELSE CAST(persons_in_household AS DOUBLE) END AS persons_in_household,
           CASE WHEN isnan(CAST(children AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'children'),
                                   CASE WHEN CAST(children AS DOUBLE) = floor(CAST(children AS DOUBLE)) THEN CAST(CAST(children AS BIGINT) AS VARCHAR) ELSE CAST(children AS VARCHAR) END)
                THEN NULL ELSE CAST(children AS DOUBLE) END AS children,
           CASE WHEN isnan(CAST(saver_score AS DOUBLE))
                  OR list_contains((SELECT codes FROM unknown WHERE feature = 'saver_score'),
                                   CASE WHEN CAST(saver_score AS DOUBLE) = floor(CAST(saver_score AS DOUBLE)) THEN CAST(CAST(saver_score AS BIGINT) AS VARCHAR) ELSE CAST(saver_score AS VARCHAR) END)
                THEN NULL ELSE CAST(saver_score AS DOUBLE) END AS saver_score
    FROM population
),
pop_fences AS (
    SELECT feature,
           greatest(min(x), quantile_cont(x, 0.25) - 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25))) AS lo,
           least(max(x), quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25))) AS hi
    FROM pop_nulled UNPIVOT (x FOR feature IN (households_active, households_stat, persons_in_household, children, saver_score))
    GROUP BY feature
),
pop_clipped AS (
    SELECT least(greatest(households_active, (SELECT lo FROM pop_fences WHERE feature = 'households_active')), (SELECT hi FROM pop_fences WHERE feature = 'households_active')) AS households_active,
           least(greatest(households_stat, (SELECT lo FROM pop_fences WHERE feature = 'households_stat')), (SELECT hi FROM pop_fences WHERE feature = 'households_stat')) AS households_stat,
           least(greatest(persons_in_household, (SELECT lo FROM pop_fences WHERE feature = 'persons_in_household')), (SELECT hi FROM pop_fences WHERE feature = 'persons_in_household')) AS persons_in_household,
           least(greatest(children, (SELECT lo FROM pop_fences WHERE feature = 'children')), (SELECT hi FROM pop_fences WHERE feature = 'children')) AS children,
           least(greatest(saver_score, (SELECT lo FROM pop_fences WHERE feature = 'saver_score')), (SELECT hi FROM pop_fences WHERE feature = 'saver_score')) AS saver_score
    FROM pop_nulled
    WHERE households_active IS NOT NULL AND households_stat IS NOT NULL AND persons_in_household IS NOT NULL AND children IS NOT NULL AND saver_score IS NOT NULL
),
pop_corr AS (
    SELECT 'households_active' AS a, 'households_stat' AS b,
           CASE WHEN count(*) < 2 OR stddev_pop(households_active) = 0 OR stddev_pop(households_stat) = 0 THEN NULL
                ELSE abs(corr(households_active, households_stat)) END AS abs_r
    FROM pop_clipped
    UNION ALL
    SELECT 'households_active' AS a, 'persons_in_household' AS b,
           CASE WHEN count(*) < 2 OR stddev_pop(households_active) = 0 OR stddev_pop(persons_in_household) = 0 THEN NULL
                ELSE abs(corr(households_active, persons_in_household)) END AS abs_r
    FROM pop_clipped
    UNION ALL
    SELECT 'households_active' AS a, 'children' AS b,
           CASE WHEN count(*) < 2 OR stddev_pop(households_active) = 0 OR stddev_pop(children) = 0 THEN NULL
                ELSE abs(corr(households_active, children)) END AS abs_r
    FROM pop_clipped
    UNION ALL
    SELECT 'households_active' AS a, 'saver_score' AS b,
           CASE WHEN count(*) < 2 OR stddev_pop(households_active) = 0 OR stddev_pop(saver_score) = 0 THEN NULL
                ELSE abs(corr(households_active, saver_score)) END AS abs_r
    FROM pop_clipped
    UNION ALL
    SELECT 'households_stat' AS a, 'persons_in_household' AS b,
           CASE WHEN count(*) < 2 OR stddev_pop(households_stat) = 0 OR stddev_pop(persons_in_household) = 0 THEN NULL
                ELSE abs(corr(households_stat, persons_in_household)) END AS abs_r
    FROM pop_clipped
    UNION ALL
    SELECT 'households_stat' AS a, 'children' AS b,
           CASE WHEN count(*) < 2 OR stddev_pop(households_stat) = 0 OR stddev_pop(children) = 0 THEN NULL
                ELSE abs(corr(households_stat, children)) END AS abs_r
    FROM pop_clipped
    UNION ALL
    SELECT 'households_stat' AS a, 'saver_score' AS b,
           CASE WHEN count(*) < 2 OR stddev_pop(households_stat) = 0 OR stddev_pop(saver_score) = 0 THEN NULL
                ELSE abs(corr(households_stat, saver_score)) END AS abs_r
    FROM pop_clipped
    UNION ALL
    SELECT 'persons_in_household' AS a, 'children' AS b,
           CASE WHEN count(*) < 2 OR stddev_pop(persons_in_household) = 0 OR stddev_pop(children) = 0 THEN NULL
                ELSE abs(corr(persons_in_household, children)) END AS abs_r
    FROM pop_clipped
    UNION ALL
    SELECT 'persons_in_household' AS a, 'saver_score' AS b,
           CASE WHEN count(*) < 2 OR stddev_pop(persons_in_household) = 0 OR stddev_pop(saver_score) = 0 THEN NULL
                ELSE abs(corr(persons_in_household, saver_score)) END AS abs_r
    FROM pop_clipped
    UNION ALL
    SELECT 'children' AS a, 'saver_score' AS b,
           CASE WHEN count(*) < 2 OR stddev_pop(children) = 0 OR stddev_pop(saver_score) = 0 THEN NULL
                ELSE abs(corr(children, saver_score)) END AS abs_r
    FROM pop_clipped
)
SELECT a, b, abs_r FROM pop_corr
