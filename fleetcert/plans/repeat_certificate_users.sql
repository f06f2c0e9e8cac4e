-- Users with at least two distinct issue times, with first and last issue and same-day reissue.
WITH d AS (
    SELECT DISTINCT user_id, created_at
    FROM user_certificates
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT user_id,
       CAST(COUNT(*) AS BIGINT) AS certificates,
       MIN(created_at) AS first_issued,
       MAX(created_at) AS last_issued,
       COUNT(DISTINCT CAST(created_at AS DATE)) < COUNT(*) AS same_day_reissue
FROM d
GROUP BY user_id
HAVING COUNT(*) >= 2
