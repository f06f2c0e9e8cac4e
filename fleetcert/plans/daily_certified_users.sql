-- Distinct users per certificate issue day over all history; NULL issue times form one row.
SELECT CAST(created_at AS DATE) AS date,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM user_certificates
GROUP BY 1
