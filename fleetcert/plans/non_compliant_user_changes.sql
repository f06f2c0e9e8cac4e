-- Changes on the list of non-compliant users from 2026-01-14 to 2026-01-22.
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
old AS (
    SELECT u.id AS user_id, l.app_version
    FROM users u
    JOIN (
        SELECT user_id, app_version, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, id DESC) AS rn
        FROM app_util_info
        WHERE app_version IS NOT NULL AND CAST(ts AS DATE) <= DATE '2026-01-14'
    ) l ON l.user_id = u.id AND l.rn = 1
    LEFT JOIN keys ka ON ka.v = l.app_version
    LEFT JOIN keys kf ON kf.v = u.firmware_version
    WHERE (u.delete_date IS NULL OR CAST(u.delete_date AS DATE) > DATE '2026-01-14')
      AND NOT (COALESCE(ka.parseable AND ka.key >= 6003002000, FALSE)
               AND COALESCE(kf.parseable AND ((kf.major = 2 AND kf.key >= 2005003000) OR (kf.major = 3 AND kf.key >= 3005003000)), FALSE))
),
new AS (
    SELECT u.id AS user_id, l.app_version
    FROM users u
    JOIN (
        SELECT user_id, app_version, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, id DESC) AS rn
        FROM app_util_info
        WHERE app_version IS NOT NULL AND CAST(ts AS DATE) <= DATE '2026-01-22'
    ) l ON l.user_id = u.id AND l.rn = 1
    LEFT JOIN keys ka ON ka.v = l.app_version
    LEFT JOIN keys kf ON kf.v = u.firmware_version
    WHERE (u.delete_date IS NULL OR CAST(u.delete_date AS DATE) > DATE '2026-01-22')
      AND NOT (COALESCE(ka.parseable AND ka.key >= 6003002000, FALSE)
               AND COALESCE(kf.parseable AND ((kf.major = 2 AND kf.key >= 2005003000) OR (kf.major = 3 AND kf.key >= 3005003000)), FALSE))
)
SELECT COALESCE(o.user_id, n.user_id),
       CASE WHEN o.user_id IS NULL THEN 'entered' WHEN n.user_id IS NULL THEN 'left' ELSE 'changed' END,
       o.app_version, n.app_version
FROM old o
FULL JOIN new n ON n.user_id = o.user_id
WHERE o.user_id IS NULL OR n.user_id IS NULL OR o.app_version <> n.app_version
