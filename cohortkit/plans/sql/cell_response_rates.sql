-- Labelled response rate per cell, with the cell's population size.
WITH m AS (SELECT cell_id, count(*) AS recipients,
                  count(*) FILTER (WHERE response = 1) AS responders
           FROM (SELECT DISTINCT * FROM mailout_train) GROUP BY cell_id),
p AS (SELECT cell_id, count(*) AS population FROM population GROUP BY cell_id)
SELECT m.cell_id, m.recipients, m.responders, m.responders / m.recipients AS rate,
       coalesce(p.population, 0) AS population
FROM m LEFT JOIN p USING (cell_id)
