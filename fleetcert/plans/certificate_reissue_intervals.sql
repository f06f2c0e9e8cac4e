-- Each user's certificate rows in order of time, with the distance to the row before.
WITH numbered AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY created_at) AS issue_number,
           lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS previous_created_at,
           created_at
    FROM user_certificates
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT *,
       (epoch_us(created_at) - epoch_us(previous_created_at)) // 1000000 AS gap_seconds,
       created_at = previous_created_at AS duplicate
FROM numbered
WHERE issue_number > 1
