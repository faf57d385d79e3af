-- Balanced class weights n / (classes * rows of class) over distinct labelled rows.
WITH rows AS (SELECT DISTINCT * FROM mailout_train),
classes AS (SELECT response, count(*) AS rows FROM rows GROUP BY response)
SELECT CAST(response AS INTEGER) AS response, rows,
       sum(rows) OVER () / (count(*) OVER () * rows) AS weight
FROM classes
