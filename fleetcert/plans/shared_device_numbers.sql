-- Normalised device numbers registered to two or more users.
WITH n AS (
    SELECT user_id, device_number, update_ts,
           NULLIF(upper(trim(device_number, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS normalised
    FROM device
)
SELECT normalised AS device_number,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
       CAST(COUNT(DISTINCT device_number) AS BIGINT) AS spellings,
       MAX(update_ts) AS last_update_ts
FROM n
WHERE normalised IS NOT NULL
GROUP BY normalised
HAVING COUNT(DISTINCT user_id) >= 2
