-- Share of distinct labelled rows that responded.
WITH rows AS (SELECT DISTINCT * FROM mailout_train)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE response = 1) AS responders,
       100.0 * count(*) FILTER (WHERE response = 1) / count(*) AS response_pct
FROM rows
