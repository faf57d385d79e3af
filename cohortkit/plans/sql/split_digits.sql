-- Wealth/life-stage code split into tens and units digits after nulling its
-- unknown codes (read from the dictionary).
WITH unknown AS (
    SELECT feature,
           list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                          lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))) AS codes
    FROM feature_dictionary
), coded AS (
    SELECT person_id,
           CASE WHEN list_contains((SELECT codes FROM unknown WHERE feature = 'wealth_stage'),
                                   wealth_stage)
                THEN NULL ELSE CAST(wealth_stage AS DOUBLE) END AS x
    FROM population
)
SELECT person_id,
       floor(x / 10) AS wealth_stage_split_wealth,
       ((x % 10) + 10) % 10 AS wealth_stage_split_life_stage
FROM coded
