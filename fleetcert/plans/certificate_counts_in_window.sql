-- Distinct certified users per day in the default window: 30 days before 2026-01-22 to 2026-01-22.
SELECT CAST(created_at AS DATE) AS certificate_date,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS certificates_created
FROM user_certificates
WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-12-23' AND DATE '2026-01-22'
GROUP BY 1
