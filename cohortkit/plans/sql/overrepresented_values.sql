-- Values of five attributes ranked by customer share minus population share,
-- over persons with at most a quarter of dictionary features unknown.
WITH dict AS (
    SELECT trim(feature) AS feature,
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
           CASE WHEN isnan(COLUMNS(['households_active', 'households_stat', 'persons_in_household',
                                    'children', 'titles_count'])) THEN NULL
                WHEN COLUMNS(['households_active', 'households_stat', 'persons_in_household',
                              'children', 'titles_count'])
                     = floor(COLUMNS(['households_active', 'households_stat',
                                      'persons_in_household', 'children', 'titles_count']))
                THEN CAST(CAST(COLUMNS(['households_active', 'households_stat',
                                        'persons_in_household', 'children', 'titles_count'])
                               AS BIGINT) AS VARCHAR)
                ELSE CAST(COLUMNS(['households_active', 'households_stat', 'persons_in_household',
                                   'children', 'titles_count']) AS VARCHAR) END,
           CAST(COLUMNS(* EXCLUDE (cohort, households_active, households_stat,
                                   persons_in_household, children, titles_count)) AS VARCHAR)
    FROM persons
),
long AS (
    FROM texted UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (cohort, pid))))
),
flags AS (
    SELECT l.cohort, l.pid, l.feature, l.v,
           (l.v IS NULL OR list_contains(d.codes, l.v)) AS missing
    FROM long l JOIN dict d USING (feature)
),
rates AS (
    SELECT cohort, pid, avg(CAST(missing AS INTEGER)) AS null_rate FROM flags GROUP BY cohort, pid
),
kept AS (
    SELECT f.cohort, f.feature, CAST(f.v AS DOUBLE) AS value
    FROM flags f JOIN rates r USING (cohort, pid)
    WHERE r.null_rate <= 0.25 AND NOT f.missing
      AND f.feature IN ('age_coarse', 'life_phase', 'youth_code', 'saver_score', 'children')
),
shares AS (
    SELECT cohort, feature, value,
           count(*) / sum(count(*)) OVER (PARTITION BY cohort, feature) AS share
    FROM kept GROUP BY cohort, feature, value
),
c AS (SELECT feature, value, share FROM shares WHERE cohort = 'customer_base'),
p AS (SELECT feature, value, share FROM shares WHERE cohort = 'population'),
g AS (
    SELECT coalesce(c.feature, p.feature) AS feature, coalesce(c.value, p.value) AS value,
           coalesce(c.share, 0.0) AS customer_share, coalesce(p.share, 0.0) AS population_share
    FROM c FULL JOIN p ON c.feature = p.feature AND c.value = p.value
)
SELECT feature, value, customer_share, population_share,
       customer_share - population_share AS gap,
       CAST(row_number() OVER (ORDER BY customer_share - population_share DESC, feature, value)
            AS INTEGER) AS rank
FROM g
