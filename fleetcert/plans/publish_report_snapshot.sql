-- Certified live users per country group, stored once for each of the run dates 2026-01-14 and 2026-01-22.
WITH counts AS (
    SELECT CASE WHEN c.name IN ('Germany', 'Austria', 'Switzerland') THEN 'Germany'
                ELSE c.name END AS country,
           CAST(COUNT(*) AS BIGINT) AS users_with_certificate
    FROM users u
    LEFT JOIN country c ON c.id = u.country_id
    WHERE u.delete_date IS NULL
      AND EXISTS (SELECT 1 FROM user_certificates uc WHERE uc.user_id = u.id)
    GROUP BY 1
)
SELECT d.snapshot_date, counts.country, counts.users_with_certificate
FROM counts
CROSS JOIN (VALUES (DATE '2026-01-14'), (DATE '2026-01-22')) AS d(snapshot_date)
