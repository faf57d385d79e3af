-- The feature dictionary with its unknown-code literal parsed into a text list.
SELECT CAST(position AS INTEGER) AS position, trim(feature) AS feature, trim(level) AS level,
       codes AS unknown_codes, CAST(len(codes) AS INTEGER) AS n_codes
FROM (
    SELECT *,
           list_filter(
               list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                              lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))),
               lambda x: length(x) > 0) AS codes
    FROM feature_dictionary
)
