-- Live users whose certificates have all been revoked or expired by 2026-01-22.
WITH log AS (
    SELECT * FROM certificate_log WHERE user_id IS NOT NULL AND CAST(ts AS DATE) <= DATE '2026-01-22'
),
issued AS (
    SELECT DISTINCT user_id, certificate_id FROM log WHERE status = 'issued'
),
ends AS (
    SELECT user_id, certificate_id, MIN(ts) AS ended_at
    FROM log
    WHERE status IN ('revoked', 'expired')
    GROUP BY ALL
),
lapsed AS (
    SELECT user_id, COUNT(*) AS certificates, MAX(ended_at) AS lapsed_at
    FROM issued LEFT JOIN ends USING (user_id, certificate_id)
    GROUP BY user_id
    HAVING COUNT(*) = COUNT(ended_at)
)
SELECT user_id, certificates, lapsed_at,
       CASE WHEN EXISTS (
           SELECT 1
           FROM log r JOIN issued USING (user_id, certificate_id) JOIN ends e USING (user_id, certificate_id)
           WHERE r.user_id = l.user_id AND r.status = 'revoked' AND r.ts = l.lapsed_at AND e.ended_at = l.lapsed_at
       ) THEN 'revoked' ELSE 'expired' END AS reason
FROM lapsed l
WHERE user_id IN (SELECT id FROM users WHERE delete_date IS NULL)
