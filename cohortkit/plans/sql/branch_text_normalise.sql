-- Persons per last purchase branch, trimmed and upper-cased; values longer
-- than 64 characters after trimming count as 'INVALID'; null is its own branch.
SELECT CASE WHEN length(trim(last_branch)) > 64 THEN 'INVALID'
            ELSE upper(trim(last_branch)) END AS branch,
       count(*) AS persons
FROM population
GROUP BY 1
