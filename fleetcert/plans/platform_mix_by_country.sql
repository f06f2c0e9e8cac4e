-- Live users per country by the platform of their latest app report of any version.
WITH live AS (
    SELECT u.id, u.common_id, u.country_id, c.name AS country, u.firmware_version
    FROM users u
    LEFT JOIN country c ON c.id = u.country_id
    WHERE u.delete_date IS NULL
),
latest AS (
    SELECT user_id, os
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, id DESC) AS rn
        FROM app_util_info
    )
    WHERE rn = 1
)
SELECT live.country,
       CASE WHEN l.user_id IS NULL THEN 'None'
            WHEN lower(l.os) LIKE '%ios%' OR lower(l.os) LIKE '%apple%' THEN 'iOS'
            WHEN lower(l.os) LIKE '%android%' THEN 'Android'
            ELSE 'Unknown' END AS device_type,
       CAST(COUNT(*) AS BIGINT) AS users
FROM live
LEFT JOIN latest l ON l.user_id = live.id
GROUP BY 1, 2
