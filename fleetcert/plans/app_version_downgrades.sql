-- Users whose parseable app version key dropped between consecutive dated reports.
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
r AS (
    SELECT a.user_id, a.ts, a.id, k.key
    FROM app_util_info a
    JOIN keys k ON k.v = a.app_version
    WHERE a.ts IS NOT NULL AND k.parseable AND a.app_version <> ''
),
l AS (
    SELECT *, lag(key) OVER (PARTITION BY user_id ORDER BY ts, id) AS pk FROM r
)
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS downgrades, MAX(ts) AS last_downgrade_ts
FROM l
WHERE key < pk
GROUP BY user_id
