-- Each recipient's record version as of the first reply, else the latest.
WITH versions AS (
    SELECT DISTINCT person_id, recorded_at, saver_score, life_phase FROM mailout_test
), first_replies AS (
    SELECT person_id, min(replied_at) AS replied_at FROM mailout_replies GROUP BY person_id
), ranked AS (
    SELECT v.*, r.replied_at, row_number() OVER (
        PARTITION BY v.person_id
        ORDER BY r.replied_at IS NOT NULL AND v.recorded_at > r.replied_at,
                 CASE WHEN r.replied_at IS NOT NULL AND v.recorded_at > r.replied_at
                      THEN epoch_us(v.recorded_at) ELSE -epoch_us(v.recorded_at) END) AS place
    FROM versions v LEFT JOIN first_replies r USING (person_id)
)
SELECT person_id, CAST(replied_at IS NOT NULL AS INTEGER) AS response, replied_at, recorded_at,
       saver_score, life_phase
FROM ranked WHERE place = 1
