-- The customer table's columns after dropping customer-only ones: population's
-- columns in population's order.
SELECT p.column_name AS "column",
       CAST(row_number() OVER (ORDER BY p.ordinal_position) AS INTEGER) AS position
FROM information_schema.columns p
WHERE p.table_name = 'population'
  AND p.column_name IN (SELECT column_name FROM information_schema.columns
                        WHERE table_name = 'customer_base')
