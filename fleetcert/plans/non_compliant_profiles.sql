-- Non-compliant live users by latest numeric app version, with platform, device and role.
WITH texts AS (
    SELECT firmware_version AS v FROM users WHERE firmware_version IS NOT NULL
    UNION
    SELECT app_version AS v FROM app_util_info WHERE app_version IS NOT NULL
),
parts AS (
    SELECT v, trim(split_part(v, '.', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS p1, trim(split_part(v, '.', 2), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS p2, trim(split_part(v, '.', 3), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS p3, trim(split_part(v, '.', 4), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS p4
    FROM texts
),
parsed AS (
    SELECT v,
           regexp_full_match(p1, '[0-9]{0,9}') AND regexp_full_match(p2, '[0-9]{0,9}')
               AND regexp_full_match(p3, '[0-9]{0,9}') AND regexp_full_match(p4, '[0-9]{0,9}') AS parseable,
           COALESCE(TRY_CAST(NULLIF(p1, '') AS BIGINT), 0) AS n1,
           COALESCE(TRY_CAST(NULLIF(p2, '') AS BIGINT), 0) AS n2,
           COALESCE(TRY_CAST(NULLIF(p3, '') AS BIGINT), 0) AS n3,
           COALESCE(TRY_CAST(NULLIF(p4, '') AS BIGINT), 0) AS n4
    FROM parts
),
keys AS (
    SELECT v, parseable,
           CASE WHEN parseable THEN n1 END AS major,
           CASE WHEN parseable THEN n1 * 1000000000 + n2 * 1000000 + n3 * 1000 + n4 END AS key
    FROM parsed
),
latest AS (
    SELECT user_id, id, app_version, os, ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, id DESC) AS rn
        FROM app_util_info
        WHERE regexp_full_match(app_version, '[0-9]+(\.[0-9]+)*')
    )
    WHERE rn = 1
),
live AS (
    SELECT u.id, u.common_id, u.country_id, c.name AS country, u.firmware_version
    FROM users u
    LEFT JOIN country c ON c.id = u.country_id
    WHERE u.delete_date IS NULL
),
roles AS (
    SELECT id AS user_id,
           CASE WHEN common_id IS NULL OR common_id = '' THEN 'SingleUser'
                WHEN row_number() OVER (PARTITION BY common_id ORDER BY id) = 1 THEN 'MainUser'
                WHEN row_number() OVER (PARTITION BY common_id ORDER BY id) = 2 THEN '2ndUser'
                ELSE 'Other' END AS user_type
    FROM users
    WHERE delete_date IS NULL
),
devices AS (
    SELECT user_id, device_number
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY update_ts DESC NULLS LAST, id DESC) AS rn
        FROM device
        WHERE device_number IS NOT NULL
    )
    WHERE rn = 1
),
flagged AS (
    SELECT live.id AS user_id, live.common_id, live.country, l.app_version, live.firmware_version,
           CASE WHEN lower(l.os) LIKE '%ios%' OR lower(l.os) LIKE '%apple%' THEN 'iOS' WHEN lower(l.os) LIKE '%android%' THEN 'Android' ELSE 'Unknown' END AS device_type,
           d.device_number,
           r.user_type,
           NOT COALESCE(ka.parseable AND ka.key >= 6003002000, FALSE) AS app_not_meeting,
           NOT COALESCE(kf.parseable AND ((kf.major = 2 AND kf.key >= 2005003000) OR (kf.major = 3 AND kf.key >= 3005003000)), FALSE) AS firmware_not_meeting
    FROM live
    JOIN latest l ON l.user_id = live.id
    LEFT JOIN keys ka ON ka.v = l.app_version
    LEFT JOIN keys kf ON kf.v = live.firmware_version
    LEFT JOIN devices d ON d.user_id = live.id
    LEFT JOIN roles r ON r.user_id = live.id
)
SELECT user_id, common_id, country, app_version, firmware_version, device_type, device_number, user_type,
       app_not_meeting, firmware_not_meeting
FROM flagged
WHERE app_not_meeting OR firmware_not_meeting
