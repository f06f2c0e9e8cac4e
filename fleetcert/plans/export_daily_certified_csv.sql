-- The exported daily series read back: distinct users per certificate issue day, NULL day included.
SELECT CAST(created_at AS DATE) AS date,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM user_certificates
GROUP BY 1
