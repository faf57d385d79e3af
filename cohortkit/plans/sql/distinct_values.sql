-- Every distinct value, null included, of each categorical population feature
-- after unknown codes are nulled, with its row count.
WITH dict AS (
    SELECT trim(feature) AS feature, lower(trim(level)) AS level,
           list_filter(
               list_transform(string_split(regexp_replace(unknown_codes, '[\[\]]', '', 'g'), ','),
                              lambda x: regexp_replace(x, '^[\s''"\r]+|[\s''"\r]+$', '', 'g')),
               lambda x: length(x) > 0) AS codes
    FROM feature_dictionary
),
persons AS (SELECT 'population' AS cohort, * FROM population),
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
)
SELECT feature, v AS value, count(*) AS n
FROM cells WHERE level = 'categorical'
GROUP BY feature, v
