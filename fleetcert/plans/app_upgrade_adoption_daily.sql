-- Per day: users with a dated versioned report so far, and those whose latest meets 6.3.2.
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
days AS (
    SELECT CAST(x AS DATE) AS date
    FROM generate_series(DATE '2025-11-23', DATE '2026-01-22', INTERVAL 1 DAY) AS g(x)
),
r AS (
    SELECT user_id, id, app_version, ts
    FROM app_util_info
    WHERE app_version IS NOT NULL AND ts IS NOT NULL
),
states AS (
    SELECT days.date, r.user_id, r.app_version,
           row_number() OVER (PARTITION BY days.date, r.user_id ORDER BY r.ts DESC, r.id DESC) AS rn
    FROM days
    JOIN r ON r.ts < days.date + INTERVAL 1 DAY
),
counted AS (
    SELECT s.date,
           COUNT(*) AS reporting_users,
           COUNT(*) FILTER (WHERE COALESCE(ka.parseable AND ka.key >= 6003002000, FALSE)) AS meeting_users
    FROM states s
    LEFT JOIN keys ka ON ka.v = s.app_version
    WHERE s.rn = 1
    GROUP BY s.date
)
SELECT days.date,
       CAST(COALESCE(c.reporting_users, 0) AS BIGINT) AS reporting_users,
       CAST(COALESCE(c.meeting_users, 0) AS BIGINT) AS meeting_users
FROM days
LEFT JOIN counted c ON c.date = days.date
