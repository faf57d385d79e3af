-- Customers per thousand population persons in each population cell.
WITH p AS (SELECT cell_id, count(*) AS population FROM population GROUP BY cell_id),
c AS (SELECT cell_id, count(*) AS customers
      FROM (SELECT DISTINCT * FROM customer_base) GROUP BY cell_id)
SELECT p.cell_id, p.population, coalesce(c.customers, 0) AS customers,
       1000.0 * coalesce(c.customers, 0) / p.population AS per_thousand
FROM p LEFT JOIN c USING (cell_id)
