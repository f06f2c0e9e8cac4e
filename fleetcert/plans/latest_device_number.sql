-- Every user's device number from the most recently synced numbered device.
SELECT user_id, id AS device_id, device_number, update_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY update_ts DESC NULLS LAST, id DESC) AS rn
    FROM device
    WHERE device_number IS NOT NULL
)
WHERE rn = 1
