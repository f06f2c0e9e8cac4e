-- Distinct certificate (user_id, created_at) pairs with their copy counts.
SELECT user_id, created_at, CAST(COUNT(*) AS BIGINT) AS copies
FROM user_certificates
GROUP BY user_id, created_at
