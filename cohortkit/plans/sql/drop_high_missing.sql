-- Features whose null share, rounded half to even to 3 places and taken over
-- the rows kept by the sparse-row rule, exceeds 0.6 in both cohorts.
WITH dict AS (
    SELECT trim(feature) AS feature, lower(trim(level)) AS level,
           list_filter(
               list_transform(string_split(regexp_replace(unknown_codes, '[\[\]]', '', 'g'), ','),
                              lambda x: regexp_replace(x, '^[\s''"\r]+|[\s''"\r]+$', '', 'g')),
               lambda x: length(x) > 0) AS codes
    FROM feature_dictionary
),
persons AS (
    SELECT 'population' AS cohort, * FROM population
    UNION ALL BY NAME
    SELECT DISTINCT 'customer_base' AS cohort,
           * EXCLUDE (customer_group, online_purchase, product_group)
    FROM customer_base
),
texted AS (
    SELECT cohort, person_id AS pid,
           CASE WHEN isnan(COLUMNS(['households_active', 'households_stat', 'persons_in_household', 'children', 'titles_count'])) THEN NULL
                WHEN COLUMNS(['households_active', 'households_stat', 'persons_in_household', 'children', 'titles_count']) = floor(COLUMNS(['households_active', 'households_stat', 'persons_in_household', 'children', 'titles_count']))
                THEN CAST(CAST(COLUMNS(['households_active', 'households_stat', 'persons_in_household', 'children', 'titles_count']) AS BIGINT) AS VARCHAR)
                ELSE CAST(COLUMNS(['households_active', 'households_stat', 'persons_in_household', 'children', 'titles_count']) AS VARCHAR) END,
           CAST(COLUMNS(* EXCLUDE (cohort, households_active, households_stat,
                                   persons_in_household, children, titles_count)) AS VARCHAR)
    FROM persons
),
long AS (
    FROM texted UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (cohort, pid))))
),
cells AS (
    SELECT l.cohort, l.pid, l.feature, d.level,
           CASE WHEN list_contains(d.codes, l.v) THEN NULL ELSE l.v END AS v
    FROM long l JOIN dict d USING (feature)
),
kept AS (
    SELECT cohort, pid FROM cells GROUP BY cohort, pid
    HAVING sum(CASE WHEN v IS NULL THEN 1 ELSE 0 END) / (SELECT count(*) FROM dict) <= 0.25
),
rates AS (
    SELECT c.cohort, c.feature, round_even(avg(CASE WHEN c.v IS NULL THEN 1.0 ELSE 0.0 END), 3) AS r
    FROM cells c JOIN kept k USING (cohort, pid) GROUP BY c.cohort, c.feature
)
SELECT d.feature, p.r AS population_rate, c.r AS customer_rate,
       coalesce(p.r > 0.6 AND c.r > 0.6, false) AS dropped
FROM dict d
LEFT JOIN rates p ON p.feature = d.feature AND p.cohort = 'population'
LEFT JOIN rates c ON c.feature = d.feature AND c.cohort = 'customer_base'
