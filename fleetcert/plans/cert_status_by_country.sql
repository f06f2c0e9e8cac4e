-- Certificate rows and uncertified live users per country group, plus a Total row.
WITH live AS (
    SELECT u.id,
           CASE WHEN c.name IN ('Germany', 'Austria', 'Switzerland') THEN 'Germany'
                WHEN c.name IS NULL THEN 'Unknown'
                ELSE c.name END AS country
    FROM users u
    LEFT JOIN country c ON c.id = u.country_id
    WHERE u.delete_date IS NULL
),
per_user AS (
    SELECT l.country, l.id, COUNT(uc.user_id) AS n
    FROM live l
    LEFT JOIN user_certificates uc ON uc.user_id = l.id
    GROUP BY l.country, l.id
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
