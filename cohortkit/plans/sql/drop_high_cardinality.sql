-- Features with more than 40 distinct values (null counting as one) after
-- unknown codes are nulled, in population or customer_base.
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
counts AS (
    SELECT cohort, feature, count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n
    FROM cells GROUP BY cohort, feature
)
SELECT d.feature,
       p.n AS population_distinct, c.n AS customer_distinct,
       coalesce(p.n > 40, false) OR coalesce(c.n > 40, false) AS dropped
FROM dict d
LEFT JOIN counts p ON p.feature = d.feature AND p.cohort = 'population'
LEFT JOIN counts c ON c.feature = d.feature AND c.cohort = 'customer_base'
