-- Box-plot statistics per numeric population feature, whiskers at the most
-- extreme observed values within 1.5 IQR of the quartiles.
WITH unknown AS (
    SELECT feature,
           list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                          lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))) AS codes
    FROM feature_dictionary
),
nulled AS (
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
long AS (
    FROM nulled UNPIVOT (x FOR feature IN (households_active, households_stat, persons_in_household, children, saver_score))
),
quart AS (
    SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3, min(x) AS mn, max(x) AS mx
    FROM long GROUP BY feature
),
features AS (SELECT unnest(['households_active', 'households_stat', 'persons_in_household', 'children', 'saver_score']) AS feature),
fences AS (
    SELECT f.feature, q.q1, q.q3,
           greatest(q.mn, q.q1 - 1.5 * (q.q3 - q.q1)) AS lo,
           least(q.mx, q.q3 + 1.5 * (q.q3 - q.q1)) AS hi
    FROM features f LEFT JOIN quart q USING (feature)
),
whiskers AS (
    SELECT l.feature,
           min(l.x) FILTER (WHERE l.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
           max(l.x) FILTER (WHERE l.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
    FROM long l JOIN quart q USING (feature)
    GROUP BY l.feature
),
outside AS (
    SELECT l.feature, count(*) FILTER (WHERE l.x < w.whisker_lo OR l.x > w.whisker_hi) AS n_outliers
    FROM long l JOIN whiskers w USING (feature)
    GROUP BY l.feature
)
SELECT f.feature, q.q1, q.median, q.q3, w.whisker_lo, w.whisker_hi,
       coalesce(o.n_outliers, 0) AS n_outliers
FROM features f LEFT JOIN quart q USING (feature) LEFT JOIN whiskers w USING (feature)
     LEFT JOIN outside o USING (feature)
