-- Per user with photos: last photo date, distinct procedures and photo rows.
SELECT user_id,
       CAST(MAX(create_ts) AS DATE) AS last_measurement_date,
       CAST(COUNT(DISTINCT procedure_id) AS BIGINT) AS procedure_count,
       CAST(COUNT(*) AS BIGINT) AS photos
FROM photo_metadata
WHERE user_id IS NOT NULL
GROUP BY user_id
