-- Labels of the distinct labelled persons kept by the sparse-row rule, the
-- null share taken over dictionary features other than person_id.
WITH dict AS (
    SELECT trim(feature) AS feature,
           list_filter(
               list_transform(string_split(regexp_replace(unknown_codes, '[\[\]]', '', 'g'), ','),
                              lambda x: regexp_replace(x, '^[\s''"\r]+|[\s''"\r]+$', '', 'g')),
               lambda x: length(x) > 0) AS codes
    FROM feature_dictionary
),
persons AS (
    SELECT DISTINCT 'mailout_train' AS cohort, * FROM mailout_train
),
texted AS (
    SELECT cohort, person_id AS pid,
           CASE WHEN isnan(COLUMNS(['households_active', 'households_stat', 'persons_in_household', 'children', 'titles_count'])) THEN NULL
                WHEN COLUMNS(['households_active', 'households_stat', 'persons_in_household', 'children', 'titles_count']) = floor(COLUMNS(['households_active', 'households_stat', 'persons_in_household', 'children', 'titles_count']))
                THEN CAST(CAST(COLUMNS(['households_active', 'households_stat', 'persons_in_household', 'children', 'titles_count']) AS BIGINT) AS VARCHAR)
                ELSE CAST(COLUMNS(['households_active', 'households_stat', 'persons_in_household', 'children', 'titles_count']) AS VARCHAR) END,
           CAST(COLUMNS(* EXCLUDE (cohort, households_active, households_stat, persons_in_household, children, titles_count, response)) AS VARCHAR)
    FROM persons
),
long AS (
    FROM texted UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (cohort, pid))))
),
flags AS (
    SELECT l.cohort, l.pid, l.feature,
           (l.v IS NULL OR list_contains(d.codes, l.v)) AS missing
    FROM long l JOIN dict d USING (feature)
),
rates AS (
    SELECT cohort, pid AS person_id,
           CAST(sum(CAST(missing AS INTEGER)) AS INTEGER) AS null_count,
           sum(CAST(missing AS INTEGER)) / (SELECT count(*) FROM dict WHERE feature <> 'person_id') AS null_rate
    FROM flags 
    WHERE feature <> 'person_id'
    GROUP BY cohort, pid
)
SELECT DISTINCT t.person_id, t.response
FROM mailout_train t JOIN rates r ON t.person_id = r.person_id
WHERE r.null_rate <= 0.25
