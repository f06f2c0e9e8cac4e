-- Distinct live users certified so far per country group and day, 2026-01-01 to 2026-01-22.
WITH live AS (
    SELECT u.id,
           CASE WHEN c.name IN ('Germany', 'Austria', 'Switzerland') THEN 'Germany'
                WHEN c.name IS NULL THEN 'Unknown'
                ELSE c.name END AS country
    FROM users u
    LEFT JOIN country c ON c.id = u.country_id
    WHERE u.delete_date IS NULL
),
firsts AS (
    SELECT user_id, CAST(MIN(created_at) AS DATE) AS fd
    FROM user_certificates
    WHERE created_at IS NOT NULL
    GROUP BY user_id
),
labelled AS (
    SELECT live.country, firsts.fd
    FROM live
    LEFT JOIN firsts ON firsts.user_id = live.id
),
days AS (
    SELECT CAST(x AS DATE) AS date
    FROM generate_series(DATE '2026-01-01', DATE '2026-01-22', INTERVAL 1 DAY) AS g(x)
)
SELECT labelled.country,
       days.date,
       CAST(COUNT(*) FILTER (WHERE labelled.fd <= days.date) AS BIGINT) AS certified_users,
       CAST(COUNT(*) AS BIGINT) AS live_users
FROM labelled
CROSS JOIN days
GROUP BY labelled.country, days.date
