-- Days from a live user's first app report meeting 6.3.2 to their first certificate.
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
first_cert AS (
    SELECT uc.user_id, MIN(uc.created_at) AS first_certificate_at
    FROM user_certificates uc
    JOIN users u ON u.id = uc.user_id AND u.delete_date IS NULL
    WHERE uc.created_at IS NOT NULL
    GROUP BY uc.user_id
),
first_ready AS (
    SELECT a.user_id, MIN(a.ts) AS first_ready_at
    FROM app_util_info a
    JOIN keys ka ON ka.v = a.app_version
    WHERE a.ts IS NOT NULL AND COALESCE(ka.parseable AND ka.key >= 6003002000, FALSE)
    GROUP BY a.user_id
)
SELECT c.user_id, r.first_ready_at, c.first_certificate_at,
       CAST(CAST(c.first_certificate_at AS DATE) - CAST(r.first_ready_at AS DATE) AS INTEGER) AS days
FROM first_cert c
JOIN first_ready r ON r.user_id = c.user_id
