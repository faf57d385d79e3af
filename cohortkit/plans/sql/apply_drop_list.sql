-- Population columns left after removing the listed features, sparing
-- mixed-level ones that are still to be split.
WITH listed AS (
    SELECT unnest(['mostly_missing', 'last_branch', 'youth_code', 'age_fine']) AS feature
),
dropped AS (
    SELECT l.feature FROM listed l LEFT JOIN feature_dictionary d ON trim(d.feature) = l.feature
    WHERE coalesce(lower(trim(d.level)), '') <> 'mixed'
)
SELECT column_name AS "column",
       CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position
FROM information_schema.columns
WHERE table_name = 'population' AND column_name NOT IN (SELECT feature FROM dropped)
