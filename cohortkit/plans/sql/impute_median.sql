-- Household and saver features with nulls (unknown codes and NaN included)
-- replaced by the population median, interpolated linearly.
WITH unknown AS (
    SELECT feature,
           list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                          lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))) AS codes
    FROM feature_dictionary
), nulled AS (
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
), med AS (
    SELECT quantile_cont(households_active, 0.5) AS households_active,
           quantile_cont(households_stat, 0.5) AS households_stat,
           quantile_cont(persons_in_household, 0.5) AS persons_in_household,
           quantile_cont(children, 0.5) AS children,
           quantile_cont(saver_score, 0.5) AS saver_score
    FROM nulled
), filled AS (
    SELECT n.person_id,
           coalesce(n.households_active, m.households_active) AS households_active,
           coalesce(n.households_stat, m.households_stat) AS households_stat,
           coalesce(n.persons_in_household, m.persons_in_household) AS persons_in_household,
           coalesce(n.children, m.children) AS children,
           coalesce(n.saver_score, m.saver_score) AS saver_score
    FROM nulled n, med m
)
SELECT * FROM filled
