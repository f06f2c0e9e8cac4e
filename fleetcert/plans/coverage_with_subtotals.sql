-- Live and certified users by country group, platform and app version, with every subtotal.
WITH latest AS (
    SELECT user_id, app_version, os
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, id DESC) AS rn
        FROM app_util_info
        WHERE app_version IS NOT NULL
    )
    WHERE rn = 1
),
people AS (
    SELECT CASE WHEN c.name IN ('Germany', 'Austria', 'Switzerland') THEN 'Germany' ELSE COALESCE(c.name, 'Unknown') END AS country,
           CASE WHEN l.user_id IS NULL THEN 'None'
                WHEN lower(l.os) LIKE '%ios%' OR lower(l.os) LIKE '%apple%' THEN 'iOS'
                WHEN lower(l.os) LIKE '%android%' THEN 'Android'
                ELSE 'Unknown' END AS device_type,
           l.app_version,
           u.id IN (SELECT user_id FROM user_certificates WHERE user_id IS NOT NULL) AS certified
    FROM users u
    LEFT JOIN country c ON c.id = u.country_id
    LEFT JOIN latest l ON l.user_id = u.id
    WHERE u.delete_date IS NULL
)
SELECT GROUPING(country) = 0, GROUPING(device_type) = 0, GROUPING(app_version) = 0,
       country, device_type, app_version, COUNT(*), COUNT(*) FILTER (WHERE certified)
FROM people
GROUP BY CUBE (country, device_type, app_version)
