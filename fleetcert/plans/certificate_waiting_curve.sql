-- Kaplan-Meier share of users still uncertified after n days, per country group, as of 2026-01-22.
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
ready AS (
    SELECT a.user_id, CAST(MIN(a.ts) AS DATE) AS day
    FROM app_util_info a
    JOIN keys ka ON ka.v = a.app_version
    WHERE ka.parseable AND ka.key >= 6003002000
    GROUP BY a.user_id
    HAVING MIN(a.ts) IS NOT NULL
),
certified AS (
    SELECT user_id, CAST(MIN(created_at) AS DATE) AS day FROM user_certificates GROUP BY user_id
),
waits AS (
    SELECT CASE WHEN co.name IN ('Germany', 'Austria', 'Switzerland') THEN 'Germany' ELSE COALESCE(co.name, 'Unknown') END AS country,
           LEAST(COALESCE(c.day, DATE '9999-01-01'), COALESCE(CAST(u.delete_date AS DATE), DATE '9999-01-01'), DATE '2026-01-22') - r.day AS days,
           COALESCE(c.day <= LEAST(COALESCE(CAST(u.delete_date AS DATE), DATE '9999-01-01'), DATE '2026-01-22'), FALSE) AS ended
    FROM users u
    JOIN ready r ON r.user_id = u.id
    LEFT JOIN certified c ON c.user_id = u.id
    LEFT JOIN country co ON co.id = u.country_id
),
steps AS (
    SELECT e.country, e.days, COUNT(*) AS certified,
           (SELECT COUNT(*) FROM waits w WHERE w.country = e.country AND w.days >= e.days) AS waiting
    FROM waits e
    WHERE e.ended AND e.days >= 0
    GROUP BY e.country, e.days
)
SELECT country, CAST(days AS INTEGER) AS days, waiting, certified,
       (SELECT PRODUCT(1 - s.certified / s.waiting) FROM steps s WHERE s.country = steps.country AND s.days <= steps.days) AS uncertified_share
FROM steps
