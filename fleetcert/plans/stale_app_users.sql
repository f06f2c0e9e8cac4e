-- Live users silent since before 2025-12-23 (30 days before 2026-01-22) or never reporting.
WITH last AS (
    SELECT user_id, MAX(ts) AS last_report_ts FROM app_util_info GROUP BY user_id
)
SELECT u.id AS user_id, l.last_report_ts,
       CAST(DATE '2026-01-22' - CAST(l.last_report_ts AS DATE) AS INTEGER) AS days_silent
FROM users u
LEFT JOIN last l ON l.user_id = u.id
WHERE u.delete_date IS NULL
  AND (l.last_report_ts IS NULL OR l.last_report_ts < TIMESTAMP '2025-12-23 00:00:00')
