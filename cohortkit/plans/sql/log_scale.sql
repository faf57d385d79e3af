-- Natural log of the household count plus two, where defined.
SELECT person_id,
       CASE WHEN households_active IS NOT NULL AND NOT isnan(households_active)
                 AND households_active + 2 > 0
            THEN ln(households_active + 2) END AS households_log
FROM population
