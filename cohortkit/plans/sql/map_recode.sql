-- Region flag as a number: exactly 'W' is 1, exactly 'O' is 0, else null.
SELECT person_id,
       CAST(CASE region_flag WHEN 'W' THEN 1 WHEN 'O' THEN 0 END AS INTEGER) AS region_flag_num
FROM population
