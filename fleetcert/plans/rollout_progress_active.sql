-- Rollout progress for the users active on 2026-01-22 (measured photo since 2025-12-23).
WITH cohort AS (
    SELECT u.id
    FROM users u
    WHERE u.delete_date IS NULL
      AND EXISTS (
          SELECT 1 FROM photo_metadata p
          WHERE p.user_id = u.id
            AND p.create_ts >= TIMESTAMP '2025-12-23 00:00:00'
            AND EXISTS (SELECT 1 FROM photo_measures m WHERE m.photo_metadata_id = p.id)
      )
),
counted AS (
    SELECT CAST(uc.created_at AS DATE) AS d
    FROM user_certificates uc
    JOIN cohort ON cohort.id = uc.user_id
    WHERE uc.created_at IS NOT NULL
),
days AS (
    SELECT CAST(x AS DATE) AS date
    FROM generate_series(DATE '2026-01-01', DATE '2026-01-22', INTERVAL 1 DAY) AS g(x)
)
SELECT days.date,
       CAST((SELECT COUNT(*) FROM counted WHERE d = days.date) AS BIGINT) AS new_certificates,
       CAST((SELECT COUNT(*) FROM counted WHERE d <= days.date) AS BIGINT) AS cumulative_with_certificate,
       CAST((SELECT COUNT(*) FROM cohort) - (SELECT COUNT(*) FROM counted WHERE d <= days.date) AS BIGINT)
           AS cumulative_without_certificate
FROM days
