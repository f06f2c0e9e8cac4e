-- Firmware of every live user's last synced device and the version stored with the user, each with its verdict.
WITH texts AS (
    SELECT firmware_version AS v FROM users
    UNION
    SELECT firmware_version AS v FROM device_sync
),
parts AS (
    SELECT v, list_transform([1, 2, 3, 4], lambda i: trim(split_part(v, '.', i), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS p
    FROM texts
    WHERE v IS NOT NULL
),
numbers AS (
    SELECT v, list_transform(p, lambda x: COALESCE(TRY_CAST(NULLIF(x, '') AS BIGINT), 0)) AS n
    FROM parts
    WHERE len(list_filter(p, lambda x: NOT regexp_full_match(x, '[0-9]{0,9}'))) = 0
),
passing AS (
    SELECT v
    FROM numbers
    WHERE n[1] IN (2, 3) AND n[1] * 1000000000 + n[2] * 1000000 + n[3] * 1000 + n[4] >= n[1] * 1000000000 + 5003000
),
latest AS (
    SELECT d.user_id, s.device_id, s.firmware_version, s.sync_ts,
           row_number() OVER (PARTITION BY d.user_id ORDER BY s.sync_ts DESC NULLS LAST, s.id DESC) AS place
    FROM device_sync s JOIN device d ON d.id = s.device_id
    WHERE s.firmware_version IS NOT NULL
)
SELECT l.user_id, l.device_id, l.firmware_version, l.sync_ts, u.firmware_version AS recorded_version,
       l.firmware_version IN (SELECT v FROM passing) AS device_meeting,
       COALESCE(u.firmware_version IN (SELECT v FROM passing), FALSE) AS recorded_meeting
FROM latest l JOIN users u ON u.id = l.user_id
WHERE l.place = 1 AND u.delete_date IS NULL
