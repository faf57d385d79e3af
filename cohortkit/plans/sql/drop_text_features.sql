-- Population columns still stored as text once the recoded and split features
-- are gone; each is dropped.
SELECT column_name AS feature, true AS dropped
FROM information_schema.columns
WHERE table_name = 'population' AND data_type = 'VARCHAR'
  AND column_name NOT IN ('region_flag', 'wealth_group', 'wealth_stage', 'inserted_at')
