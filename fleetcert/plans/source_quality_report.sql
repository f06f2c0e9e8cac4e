-- Rows breaking each data rule per raw table, judged on 2026-01-22.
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
)
SELECT 'users' AS table_name, 'unknown_country' AS rule, CAST(COUNT(*) FILTER (WHERE country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country c WHERE c.id = users.country_id)) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM users
UNION ALL
SELECT 'users' AS table_name, 'unparseable_firmware' AS rule, CAST(COUNT(*) FILTER (WHERE firmware_version IS NOT NULL AND NOT COALESCE((SELECT k.parseable FROM keys k WHERE k.v = users.firmware_version), FALSE)) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM users
UNION ALL
SELECT 'user_certificates' AS table_name, 'null_user' AS rule, CAST(COUNT(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM user_certificates
UNION ALL
SELECT 'user_certificates' AS table_name, 'unknown_user' AS rule, CAST(COUNT(*) FILTER (WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = user_certificates.user_id)) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM user_certificates
UNION ALL
SELECT 'user_certificates' AS table_name, 'null_time' AS rule, CAST(COUNT(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM user_certificates
UNION ALL
SELECT 'user_certificates' AS table_name, 'future_time' AS rule, CAST(COUNT(*) FILTER (WHERE CAST(created_at AS DATE) > DATE '2026-01-22') AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM user_certificates
UNION ALL
SELECT 'user_certificates' AS table_name, 'duplicate_row' AS rule, CAST((SELECT COUNT(*) FROM user_certificates) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM user_certificates)) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM user_certificates) AS BIGINT) AS rows_checked
UNION ALL
SELECT 'app_util_info' AS table_name, 'unknown_user' AS rule, CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = app_util_info.user_id)) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM app_util_info
UNION ALL
SELECT 'app_util_info' AS table_name, 'unparseable_version' AS rule, CAST(COUNT(*) FILTER (WHERE app_version IS NOT NULL AND NOT COALESCE((SELECT k.parseable FROM keys k WHERE k.v = app_util_info.app_version), FALSE)) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM app_util_info
UNION ALL
SELECT 'app_util_info' AS table_name, 'null_time' AS rule, CAST(COUNT(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM app_util_info
UNION ALL
SELECT 'app_util_info' AS table_name, 'future_time' AS rule, CAST(COUNT(*) FILTER (WHERE CAST(ts AS DATE) > DATE '2026-01-22') AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM app_util_info
UNION ALL
SELECT 'device' AS table_name, 'unknown_user' AS rule, CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = device.user_id)) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM device
UNION ALL
SELECT 'device' AS table_name, 'null_device_number' AS rule, CAST(COUNT(*) FILTER (WHERE device_number IS NULL) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM device
UNION ALL
SELECT 'photo_metadata' AS table_name, 'null_user' AS rule, CAST(COUNT(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM photo_metadata
UNION ALL
SELECT 'photo_metadata' AS table_name, 'unknown_user' AS rule, CAST(COUNT(*) FILTER (WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = photo_metadata.user_id)) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM photo_metadata
UNION ALL
SELECT 'photo_metadata' AS table_name, 'future_time' AS rule, CAST(COUNT(*) FILTER (WHERE CAST(create_ts AS DATE) > DATE '2026-01-22') AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM photo_metadata
UNION ALL
SELECT 'photo_measures' AS table_name, 'unknown_photo' AS rule, CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM photo_metadata p WHERE p.id = photo_measures.photo_metadata_id)) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM photo_measures
UNION ALL
SELECT 'photo_measures' AS table_name, 'null_value' AS rule, CAST(COUNT(*) FILTER (WHERE value IS NULL) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM photo_measures
UNION ALL
SELECT 'photo_measures' AS table_name, 'duplicate_row' AS rule, CAST((SELECT COUNT(*) FROM photo_measures) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM photo_measures)) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM photo_measures) AS BIGINT) AS rows_checked
UNION ALL
SELECT 'measure_procedure' AS table_name, 'unknown_user' AS rule, CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = measure_procedure.user_id)) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM measure_procedure
UNION ALL
SELECT 'measure_procedure' AS table_name, 'null_time' AS rule, CAST(COUNT(*) FILTER (WHERE procedure_date IS NULL) AS BIGINT) AS failing_rows, CAST(COUNT(*) AS BIGINT) AS rows_checked FROM measure_procedure
UNION ALL
SELECT 'measure_procedure' AS table_name, 'duplicate_row' AS rule, CAST((SELECT COUNT(*) FROM measure_procedure) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM measure_procedure)) AS BIGINT) AS failing_rows, CAST((SELECT COUNT(*) FROM measure_procedure) AS BIGINT) AS rows_checked
