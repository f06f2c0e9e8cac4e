-- App and firmware versions in use when certificates were issued.
WITH issued AS (
    SELECT DISTINCT user_id, created_at FROM user_certificates WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
app AS (
    SELECT i.user_id, i.created_at, arg_max(a.app_version, (a.ts, a.id)) AS app_version
    FROM issued i JOIN app_util_info a ON a.user_id = i.user_id AND a.ts <= i.created_at AND a.app_version IS NOT NULL
    GROUP BY ALL
),
firmware AS (
    SELECT i.user_id, i.created_at, arg_max(s.firmware_version, (s.sync_ts, s.id)) AS firmware_version
    FROM issued i
    JOIN device d ON d.user_id = i.user_id
    JOIN device_sync s ON s.device_id = d.id AND s.sync_ts <= i.created_at AND s.firmware_version IS NOT NULL
    GROUP BY ALL
)
SELECT app_version, firmware_version, COUNT(*) AS certificates, COUNT(DISTINCT user_id) AS users
FROM issued LEFT JOIN app USING (user_id, created_at) LEFT JOIN firmware USING (user_id, created_at)
GROUP BY ALL
