-- Certificate status per country group for users active on 2026-01-22 (30-day lookback).
WITH active AS (
    SELECT u.id,
           CASE WHEN c.name IN ('Germany', 'Austria', 'Switzerland') THEN 'Germany'
                WHEN c.name IS NULL THEN 'Unknown'
                ELSE c.name END AS country
    FROM users u
    LEFT JOIN country c ON c.id = u.country_id
    WHERE u.delete_date IS NULL
      AND EXISTS (
          SELECT 1 FROM photo_metadata p
          WHERE p.user_id = u.id
            AND p.create_ts >= TIMESTAMP '2025-12-23 00:00:00'
            AND EXISTS (SELECT 1 FROM photo_measures m WHERE m.photo_metadata_id = p.id)
      )
),
per_user AS (
    SELECT a.country, a.id, COUNT(uc.user_id) AS n
    FROM active a
    LEFT JOIN user_certificates uc ON uc.user_id = a.id
    GROUP BY a.country, a.id
),
grouped AS (
    SELECT country,
           CAST(SUM(n) AS BIGINT) AS updated,
           CAST(COUNT(*) FILTER (WHERE n = 0) AS BIGINT) AS not_updated
    FROM per_user
    GROUP BY country
)
SELECT country, updated, not_updated, updated + not_updated AS total
FROM grouped
UNION ALL
SELECT 'Total',
       CAST(SUM(updated) AS BIGINT),
       CAST(SUM(not_updated) AS BIGINT),
       CAST(SUM(updated + not_updated) AS BIGINT)
FROM grouped
