-- Coded text columns as numbers, their unknown codes (from the dictionary) null.
WITH unknown AS (
    SELECT feature,
           list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                          lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))) AS codes
    FROM feature_dictionary
)
SELECT person_id,
       CASE WHEN list_contains((SELECT codes FROM unknown WHERE feature = 'wealth_group'),
                               wealth_group)
            THEN NULL ELSE CAST(wealth_group AS DOUBLE) END AS wealth_group_num,
       CASE WHEN list_contains((SELECT codes FROM unknown WHERE feature = 'wealth_stage'),
                               wealth_stage)
            THEN NULL ELSE CAST(wealth_stage AS DOUBLE) END AS wealth_stage_num
FROM population
