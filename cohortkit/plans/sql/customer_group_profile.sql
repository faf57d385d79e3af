-- Mean saver score, age band and children per customer group, product group and online flag.
WITH dict AS (
    SELECT trim(feature) AS feature,
           list_filter(
               list_transform(string_split(regexp_replace(unknown_codes, '[\[\]]', '', 'g'), ','),
                              lambda x: regexp_replace(x, '^[\s''"\r]+|[\s''"\r]+$', '', 'g')),
               lambda x: length(x) > 0) AS codes
    FROM feature_dictionary
),
customers AS (SELECT DISTINCT * FROM customer_base),
long AS (
    SELECT person_id AS pid, customer_group, product_group, online_purchase, feature, v
    FROM (SELECT person_id, customer_group, product_group, online_purchase,
                 CAST(saver_score AS VARCHAR) AS saver_score,
                 CAST(age_coarse AS VARCHAR) AS age_coarse,
                 CASE WHEN isnan(children) THEN NULL
                      WHEN children = floor(children)
                      THEN CAST(CAST(children AS BIGINT) AS VARCHAR)
                      ELSE CAST(children AS VARCHAR) END AS children
          FROM customers)
    UNPIVOT INCLUDE NULLS (v FOR feature IN (saver_score, age_coarse, children))
),
kept AS (
    SELECT l.*, CASE WHEN l.v IS NULL OR list_contains(d.codes, l.v) THEN NULL
                     ELSE CAST(l.v AS DOUBLE) END AS x
    FROM long l JOIN dict d USING (feature)
)
SELECT customer_group, product_group, CAST(online_purchase AS INTEGER) AS online_purchase,
       count(DISTINCT pid) AS customers,
       avg(x) FILTER (WHERE feature = 'saver_score') AS mean_saver_score,
       avg(x) FILTER (WHERE feature = 'age_coarse') AS mean_age_coarse,
       avg(x) FILTER (WHERE feature = 'children') AS mean_children
FROM kept
GROUP BY customer_group, product_group, online_purchase
