-- Certificate rows and distinct users for every day from 2025-11-23 to 2026-01-22, zeros included.
WITH days AS (
    SELECT CAST(x AS DATE) AS date
    FROM generate_series(DATE '2025-11-23', DATE '2026-01-22', INTERVAL 1 DAY) AS g(x)
),
c AS (
    SELECT CAST(created_at AS DATE) AS d, user_id
    FROM user_certificates
    WHERE created_at IS NOT NULL
)
SELECT days.date,
       CAST(COUNT(c.d) AS BIGINT) AS certificate_rows,
       CAST(COUNT(DISTINCT c.user_id) AS BIGINT) AS users
FROM days
LEFT JOIN c ON c.d = days.date
GROUP BY days.date
