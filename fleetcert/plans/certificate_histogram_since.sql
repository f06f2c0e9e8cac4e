-- Distinct certified users per day from 2025-11-24 on, no upper bound.
SELECT CAST(created_at AS DATE) AS certificate_date,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS certificates_created
FROM user_certificates
WHERE CAST(created_at AS DATE) >= DATE '2025-11-24'
GROUP BY 1
