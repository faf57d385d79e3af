-- Unrounded share of null cells per cohort and feature after unknown codes are nulled.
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
    UNION ALL BY NAME
    SELECT DISTINCT 'mailout_train' AS cohort, * EXCLUDE (response) FROM mailout_train
    UNION ALL BY NAME
    SELECT 'mailout_test' AS cohort, * EXCLUDE (recorded_at, received_at)
    FROM mailout_test
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY recorded_at DESC) = 1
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
    SELECT l.cohort, l.pid, l.feature, l.v IS NULL AS null_before,
           (l.v IS NULL OR list_contains(d.codes, l.v)) AS missing
    FROM long l JOIN dict d USING (feature)
)
SELECT cohort, feature, avg(CAST(missing AS INTEGER)) AS null_rate
FROM flags
GROUP BY cohort, feature
