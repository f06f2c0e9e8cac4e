-- Per user: latest procedure time and number of distinct procedure times.
SELECT user_id,
       MAX(procedure_date) AS last_procedure_date,
       CAST(COUNT(DISTINCT procedure_date) AS BIGINT) AS procedures
FROM measure_procedure
GROUP BY user_id
