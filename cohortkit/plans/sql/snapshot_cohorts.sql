-- Per cohort: rows delivered, rows kept (exact repeats once; latest version per
-- person for the campaign test records), distinct persons, dictionary features
-- missing from the table and null cells (NaN included) over dictionary features.
WITH dict AS (SELECT trim(feature) AS feature FROM feature_dictionary),
kept AS (
    SELECT DISTINCT 'population' AS cohort, * FROM population
    UNION ALL BY NAME
    SELECT DISTINCT 'customer_base' AS cohort,
           * EXCLUDE (customer_group, online_purchase, product_group)
    FROM customer_base
    UNION ALL BY NAME
    SELECT DISTINCT 'mailout_train' AS cohort, * EXCLUDE (response) FROM mailout_train
    UNION ALL BY NAME
    SELECT 'mailout_test' AS cohort, * EXCLUDE (recorded_at, received_at)
    FROM (SELECT DISTINCT * FROM mailout_test)
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY recorded_at DESC) = 1
),
texted AS (
    SELECT cohort, person_id AS pid,
           CASE WHEN isnan(COLUMNS(['households_active', 'households_stat', 'persons_in_household', 'children', 'titles_count'])) THEN NULL
                ELSE CAST(COLUMNS(['households_active', 'households_stat', 'persons_in_household', 'children', 'titles_count']) AS VARCHAR) END,
           CAST(COLUMNS(* EXCLUDE (cohort, households_active, households_stat,
                                   persons_in_household, children, titles_count)) AS VARCHAR)
    FROM kept
),
long AS (
    FROM texted UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (cohort, pid))))
),
nulls AS (
    SELECT l.cohort, count(*) FILTER (WHERE l.v IS NULL) AS null_cells
    FROM long l JOIN dict d USING (feature)
    GROUP BY l.cohort
),
counts AS (
    SELECT cohort, count(*) AS rows_kept, count(DISTINCT person_id) AS persons
    FROM kept GROUP BY cohort
),
delivered AS (
    SELECT 'population' AS cohort, count(*) AS rows_read FROM population
    UNION ALL SELECT 'customer_base', count(*) FROM customer_base
    UNION ALL SELECT 'mailout_train', count(*) FROM mailout_train
    UNION ALL SELECT 'mailout_test', count(*) FROM mailout_test
),
absent AS (
    SELECT t.cohort,
           (SELECT count(*) FROM dict d
            WHERE d.feature NOT IN (SELECT column_name FROM information_schema.columns c
                                    WHERE c.table_name = t.cohort)) AS missing_features
    FROM delivered t
)
SELECT d.cohort, d.rows_read, c.rows_kept, c.persons, a.missing_features, n.null_cells
FROM delivered d JOIN counts c USING (cohort) JOIN absent a USING (cohort) JOIN nulls n USING (cohort)
