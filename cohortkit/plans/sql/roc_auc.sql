-- ROC AUC of the saver score (unknown codes left out) as a response score on
-- the distinct labelled rows: share of responder/non-responder pairs ordered
-- right, ties counting one half.
WITH unknown AS (
    SELECT feature,
           list_transform(string_split(replace(replace(unknown_codes, '[', ''), ']', ''), ','),
                          lambda x: trim(x, ' ''"' || chr(9) || chr(10) || chr(13))) AS codes
    FROM feature_dictionary
),
labelled AS (SELECT DISTINCT * FROM mailout_train),
scored AS (
    SELECT response, CAST(saver_score AS DOUBLE) AS score
    FROM labelled
    WHERE saver_score IS NOT NULL
      AND NOT coalesce(list_contains((SELECT codes FROM unknown WHERE feature = 'saver_score'),
                                     CAST(saver_score AS VARCHAR)), false)
),
pos AS (SELECT score FROM scored WHERE response = 1),
neg AS (SELECT score FROM scored WHERE response = 0),
won AS (
    SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w
    FROM pos p, neg n
)
SELECT 'saver_score' AS feature,
       (SELECT count(*) FROM pos) * (SELECT count(*) FROM neg) AS pairs,
       CASE WHEN (SELECT count(*) FROM pos) * (SELECT count(*) FROM neg) = 0 THEN NULL
            ELSE (SELECT w FROM won) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
