-- Certificate rows of live users per day from 2026-01-01 to 2026-01-22, cumulative over all history.
WITH live AS (
    SELECT id FROM users WHERE delete_date IS NULL
),
counted AS (
    SELECT CAST(uc.created_at AS DATE) AS d
    FROM user_certificates uc
    JOIN live ON live.id = uc.user_id
    WHERE uc.created_at IS NOT NULL
),
days AS (
    SELECT CAST(x AS DATE) AS date
    FROM generate_series(DATE '2026-01-01', DATE '2026-01-22', INTERVAL 1 DAY) AS g(x)
)
SELECT days.date,
       CAST((SELECT COUNT(*) FROM counted WHERE d = days.date) AS BIGINT) AS new_certificates,
       CAST((SELECT COUNT(*) FROM counted WHERE d <= days.date) AS BIGINT) AS cumulative_with_certificate,
       CAST((SELECT COUNT(*) FROM live) - (SELECT COUNT(*) FROM counted WHERE d <= days.date) AS BIGINT)
           AS cumulative_without_certificate
FROM days
