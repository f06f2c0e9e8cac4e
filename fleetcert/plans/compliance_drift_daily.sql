-- Per day, live users whose app reports crossed the app minimum (6.3.2) in either direction.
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
reports AS (
    SELECT a.user_id, a.ts, a.id, a.app_version,
           COALESCE(k.parseable AND k.key >= 6003002000, FALSE) AS meets
    FROM app_util_info a
    LEFT JOIN keys k ON k.v = a.app_version
    WHERE a.ts IS NOT NULL AND a.app_version IS NOT NULL
),
paired AS (
    SELECT user_id, ts, meets,
           lag(meets) OVER (PARTITION BY user_id ORDER BY ts, id, app_version) AS previous_meets
    FROM reports
),
per_user_day AS (
    SELECT user_id, CAST(ts AS DATE) AS day,
           bool_or(NOT meets) AS lost, bool_or(meets) AS regained
    FROM paired
    WHERE previous_meets IS NOT NULL AND meets <> previous_meets
    GROUP BY user_id, CAST(ts AS DATE)
)
SELECT day,
       CAST(COUNT(*) FILTER (WHERE lost) AS BIGINT) AS became_non_compliant,
       CAST(COUNT(*) FILTER (WHERE regained) AS BIGINT) AS became_compliant
FROM per_user_day
WHERE user_id IN (SELECT id FROM users WHERE delete_date IS NULL)
GROUP BY day
ORDER BY day
