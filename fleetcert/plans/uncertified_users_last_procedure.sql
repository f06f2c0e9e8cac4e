-- Uncertified live users with account, raw country and their latest procedure time.
SELECT u.id AS user_id,
       u.common_id,
       c.name AS country,
       (SELECT MAX(mp.procedure_date) FROM measure_procedure mp WHERE mp.user_id = u.id) AS last_measurement_date
FROM users u
LEFT JOIN country c ON c.id = u.country_id
WHERE u.delete_date IS NULL
  AND NOT EXISTS (SELECT 1 FROM user_certificates uc WHERE uc.user_id = u.id)
