-- Dictionary features by measurement level, less key and cell columns, with
-- each feature's 1-based place within its level by dictionary position.
SELECT feature, lower(trim(level)) AS level,
       CAST(row_number() OVER (PARTITION BY lower(trim(level)) ORDER BY position) AS INTEGER)
           AS ordinal_rank
FROM feature_dictionary
WHERE feature NOT IN ('person_id', 'cell_id')
