-- Live users with no certificate row, per country group with the long DACH label.
SELECT CASE WHEN c.name IN ('Germany', 'Austria', 'Switzerland') THEN 'Germany + Austria + Switzerland'
            ELSE c.name END AS country,
       CAST(COUNT(*) AS BIGINT) AS users_without_certificate
FROM users u
LEFT JOIN country c ON c.id = u.country_id
WHERE u.delete_date IS NULL
  AND NOT EXISTS (SELECT 1 FROM user_certificates uc WHERE uc.user_id = u.id)
GROUP BY 1
