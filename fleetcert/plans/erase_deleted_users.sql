-- Rows per table that belong to users deleted by 2026-01-22, and all others.
WITH gone AS (
    SELECT id FROM users WHERE CAST(delete_date AS DATE) <= DATE '2026-01-22'
),
devices AS (
    SELECT id FROM device WHERE user_id IN (FROM gone)
),
photos AS (
    SELECT id FROM photo_metadata WHERE user_id IN (FROM gone)
),
flagged AS (
    SELECT 'users' AS table_name, id IN (FROM gone) AS removed FROM users
    UNION ALL SELECT 'user_certificates', user_id IN (FROM gone) FROM user_certificates
    UNION ALL SELECT 'certificate_log', user_id IN (FROM gone) FROM certificate_log
    UNION ALL SELECT 'app_util_info', user_id IN (FROM gone) FROM app_util_info
    UNION ALL SELECT 'device', user_id IN (FROM gone) FROM device
    UNION ALL SELECT 'device_sync', device_id IN (FROM devices) FROM device_sync
    UNION ALL SELECT 'photo_metadata', user_id IN (FROM gone) FROM photo_metadata
    UNION ALL SELECT 'photo_measures', photo_metadata_id IN (FROM photos) FROM photo_measures
    UNION ALL SELECT 'measure_arrival', photo_metadata_id IN (FROM photos) FROM measure_arrival
    UNION ALL SELECT 'measure_procedure', user_id IN (FROM gone) FROM measure_procedure
)
SELECT table_name, COUNT(*) FILTER (WHERE removed) AS removed_rows, COUNT(*) FILTER (WHERE removed IS NOT TRUE) AS kept_rows
FROM flagged
GROUP BY table_name
