-- Live users with a measured photo in the 30 days up to each day, 2025-11-23 to 2026-01-22.
WITH days AS (
    SELECT CAST(x AS DATE) AS date
    FROM generate_series(DATE '2025-11-23', DATE '2026-01-22', INTERVAL 1 DAY) AS g(x)
),
mp AS (
    SELECT DISTINCT p.user_id, CAST(p.create_ts AS DATE) AS day
    FROM photo_metadata p
    JOIN users u ON u.id = p.user_id AND u.delete_date IS NULL
    WHERE EXISTS (SELECT 1 FROM photo_measures m WHERE m.photo_metadata_id = p.id)
)
SELECT days.date, CAST(COUNT(DISTINCT mp.user_id) AS BIGINT) AS active_users
FROM days
LEFT JOIN mp ON mp.day BETWEEN days.date - 30 AND days.date
GROUP BY days.date
