-- Weekly first-certificate cohorts and their measuring users in weeks 0 to 8.
WITH firsts AS (
    SELECT user_id, CAST(date_trunc('week', MIN(created_at)) AS DATE) AS cw
    FROM user_certificates
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY user_id
),
mp AS (
    SELECT DISTINCT p.user_id, CAST(date_trunc('week', p.create_ts) AS DATE) AS pw
    FROM photo_metadata p
    WHERE p.user_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM photo_measures m WHERE m.photo_metadata_id = p.id)
),
sizes AS (
    SELECT cw, COUNT(*) AS n FROM firsts GROUP BY cw
),
offs AS (
    SELECT CAST(range AS INTEGER) AS o FROM range(0, 9)
),
act AS (
    SELECT f.cw, CAST((mp.pw - f.cw) / 7 AS INTEGER) AS o, COUNT(DISTINCT f.user_id) AS a
    FROM firsts f
    JOIN mp ON mp.user_id = f.user_id
    WHERE mp.pw BETWEEN f.cw AND f.cw + 56
    GROUP BY 1, 2
)
SELECT s.cw AS cohort_week, offs.o AS week_offset, CAST(s.n AS BIGINT) AS cohort_size,
       CAST(COALESCE(act.a, 0) AS BIGINT) AS active_users
FROM sizes s
CROSS JOIN offs
LEFT JOIN act ON act.cw = s.cw AND act.o = offs.o
