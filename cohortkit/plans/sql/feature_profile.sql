-- Profile of every dictionary feature of population and distinct customer rows,
-- values as stored: nulls, null share, distinct values and numeric statistics.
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
types AS (
    SELECT table_name AS cohort, column_name AS feature,
           data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS numeric
    FROM information_schema.columns
    WHERE table_name IN ('population', 'customer_base')
),
cells AS (
    SELECT l.cohort, l.feature, t.numeric, l.v AS v
    FROM long l JOIN dict d USING (feature) JOIN types t USING (cohort, feature)
),
valued AS (
    SELECT *, CASE WHEN numeric THEN CAST(v AS DOUBLE) END AS x FROM cells
),
stats AS (
    SELECT cohort, feature, numeric,
           count(*) FILTER (WHERE v IS NULL) AS n_nulls,
           round_even(count(*) FILTER (WHERE v IS NULL) / count(*), 3) AS null_rate,
           count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_distinct,
           count(v) AS n_values,
           avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS mn, max(x) AS mx,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM valued GROUP BY cohort, feature, numeric
)
SELECT cohort, feature, n_nulls, null_rate, n_distinct,
       CASE WHEN numeric THEN n_values END AS n_values,
       CASE WHEN numeric THEN mean END AS mean,
       CASE WHEN numeric THEN std END AS std,
       CASE WHEN numeric THEN mn END AS min,
       CASE WHEN numeric THEN mx END AS max,
       CASE WHEN numeric THEN q1 END AS q1,
       CASE WHEN numeric THEN q3 END AS q3,
       CASE WHEN numeric THEN q3 - q1 END AS iqr
FROM stats
