-- Live users with no versioned app report, and how many reports they sent.
WITH live AS (
    SELECT u.id, u.common_id, u.country_id, c.name AS country, u.firmware_version
    FROM users u
    LEFT JOIN country c ON c.id = u.country_id
    WHERE u.delete_date IS NULL
)
SELECT live.id AS user_id, live.country, live.firmware_version,
       CAST((SELECT COUNT(*) FROM app_util_info a WHERE a.user_id = live.id) AS BIGINT) AS reports
FROM live
WHERE NOT EXISTS (SELECT 1 FROM app_util_info a WHERE a.user_id = live.id AND a.app_version IS NOT NULL)
