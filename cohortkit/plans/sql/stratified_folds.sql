-- Ten folds per response class over distinct labelled persons ordered by id,
-- sizes differing by at most one, larger folds first.
SELECT person_id, response,
       CAST(ntile(10) OVER (PARTITION BY response ORDER BY person_id) - 1 AS INTEGER) AS fold
FROM (SELECT DISTINCT * FROM mailout_train)
