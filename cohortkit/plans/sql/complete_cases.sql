-- Population persons with none of five count features null or unknown.
WITH dict AS (
    SELECT trim(feature) AS feature,
           list_filter(
               list_transform(string_split(regexp_replace(unknown_codes, '[\[\]]', '', 'g'), ','),
                              lambda x: regexp_replace(x, '^[\s''"\r]+|[\s''"\r]+$', '', 'g')),
               lambda x: length(x) > 0) AS codes
    FROM feature_dictionary
),
long AS (
    FROM (
        SELECT person_id AS pid,
               CASE WHEN isnan(COLUMNS(['households_active', 'households_stat',
                                        'persons_in_household', 'children'])) THEN NULL
                    WHEN COLUMNS(['households_active', 'households_stat',
                                  'persons_in_household', 'children'])
                         = floor(COLUMNS(['households_active', 'households_stat',
                                          'persons_in_household', 'children']))
                    THEN CAST(CAST(COLUMNS(['households_active', 'households_stat',
                                            'persons_in_household', 'children']) AS BIGINT)
                              AS VARCHAR)
                    ELSE CAST(COLUMNS(['households_active', 'households_stat',
                                       'persons_in_household', 'children']) AS VARCHAR) END,
               CAST(saver_score AS VARCHAR) AS saver_score
        FROM population)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (households_active, households_stat,
                                             persons_in_household, children, saver_score))
),
flags AS (
    SELECT l.pid, (l.v IS NULL OR list_contains(d.codes, l.v)) AS missing
    FROM long l JOIN dict d USING (feature)
)
SELECT count(*) AS rows, count(*) FILTER (WHERE n_missing = 0) AS complete,
       count(*) FILTER (WHERE n_missing = 0) / count(*) AS share
FROM (SELECT pid, sum(CAST(missing AS INTEGER)) AS n_missing FROM flags GROUP BY pid)
