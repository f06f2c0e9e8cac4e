-- Distinct live users certified on or before each day from 2026-01-01 to 2026-01-22.
WITH live AS (
    SELECT id FROM users WHERE delete_date IS NULL
),
firsts AS (
    SELECT uc.user_id, CAST(MIN(uc.created_at) AS DATE) AS fd
    FROM user_certificates uc
    WHERE uc.created_at IS NOT NULL
      AND EXISTS (SELECT 1 FROM live WHERE live.id = uc.user_id)
    GROUP BY uc.user_id
),
days AS (
    SELECT CAST(x AS DATE) AS date
    FROM generate_series(DATE '2026-01-01', DATE '2026-01-22', INTERVAL 1 DAY) AS g(x)
)
SELECT days.date,
       CAST((SELECT COUNT(*) FROM firsts WHERE fd = days.date) AS BIGINT) AS newly_certified,
       CAST((SELECT COUNT(*) FROM firsts WHERE fd <= days.date) AS BIGINT) AS certified_users,
       CAST(GREATEST((SELECT COUNT(*) FROM live) - (SELECT COUNT(*) FROM firsts WHERE fd <= days.date), 0) AS BIGINT)
           AS uncertified_users
FROM days
