-- Fact rows whose user or photo reference points nowhere, per table and value.
SELECT 'user_certificates' AS table_name, x.user_id AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows
FROM user_certificates x
WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users r WHERE r.id = x.user_id)
GROUP BY x.user_id
UNION ALL
SELECT 'app_util_info' AS table_name, x.user_id AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows
FROM app_util_info x
WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users r WHERE r.id = x.user_id)
GROUP BY x.user_id
UNION ALL
SELECT 'device' AS table_name, x.user_id AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows
FROM device x
WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users r WHERE r.id = x.user_id)
GROUP BY x.user_id
UNION ALL
SELECT 'photo_metadata' AS table_name, x.user_id AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows
FROM photo_metadata x
WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users r WHERE r.id = x.user_id)
GROUP BY x.user_id
UNION ALL
SELECT 'measure_procedure' AS table_name, x.user_id AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows
FROM measure_procedure x
WHERE x.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users r WHERE r.id = x.user_id)
GROUP BY x.user_id
UNION ALL
SELECT 'photo_measures' AS table_name, x.photo_metadata_id AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows
FROM photo_measures x
WHERE x.photo_metadata_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM photo_metadata r WHERE r.id = x.photo_metadata_id)
GROUP BY x.photo_metadata_id
