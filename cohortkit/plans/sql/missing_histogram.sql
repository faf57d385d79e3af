-- Per-person null shares of the population in 90 equal-width bins between
-- their minimum and maximum; the maximum falls in bin 90, empty bins count 0.
WITH dict AS (
    SELECT trim(feature) AS feature,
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
           CAST(COLUMNS(* EXCLUDE (cohort, households_active, households_stat, persons_in_household, children, titles_count)) AS VARCHAR)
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
           sum(CAST(missing AS INTEGER)) / (SELECT count(*) FROM dict) AS null_rate
    FROM flags 
    GROUP BY cohort, pid
),
span AS (
    SELECT min(null_rate) AS lo, max(null_rate) AS hi, (max(null_rate) - min(null_rate)) / 90 AS w
    FROM rates
),
binned AS (
    SELECT CASE WHEN s.w = 0 THEN 1
                ELSE least(CAST(floor((r.null_rate - s.lo) / s.w) AS INTEGER) + 1, 90) END AS bin
    FROM rates r, span s
),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 91))
SELECT b.bin, s.lo + (b.bin - 1) * s.w AS lo, s.lo + b.bin * s.w AS hi,
       (SELECT count(*) FROM binned x WHERE x.bin = b.bin) AS n
FROM bins b, span s
