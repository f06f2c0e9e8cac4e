-- Coverage per country group on 2026-01-22 and the day 90% of live users are projected to be certified.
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
stats AS (
    SELECT live.country,
           COUNT(*) AS live_users,
           COUNT(*) FILTER (WHERE f.fd <= DATE '2026-01-22') AS certified_users,
           COUNT(*) FILTER (WHERE f.fd <= DATE '2026-01-22' AND f.fd > DATE '2026-01-08') AS recent
    FROM live
    LEFT JOIN firsts f ON f.user_id = live.id
    GROUP BY live.country
),
shaped AS (
    SELECT country, live_users, certified_users,
           CAST(certified_users AS DOUBLE) / live_users AS certified_share,
           recent,
           recent / 14.0 AS daily_rate,
           0.9 AS target_share,
           GREATEST(CAST(CEIL(live_users * 0.9) AS BIGINT) - certified_users, 0) AS users_to_target
    FROM stats
)
SELECT country, CAST(live_users AS BIGINT) AS live_users, CAST(certified_users AS BIGINT) AS certified_users,
       certified_share, CAST(daily_rate AS DOUBLE) AS daily_rate, CAST(target_share AS DOUBLE) AS target_share,
       CAST(users_to_target AS BIGINT) AS users_to_target,
       CASE WHEN users_to_target = 0 THEN DATE '2026-01-22'
            WHEN daily_rate > 0 AND (users_to_target * 14 + recent - 1) // recent <= 3650 THEN CAST(DATE '2026-01-22' + CAST((users_to_target * 14 + recent - 1) // recent AS INTEGER) AS DATE)
       END AS forecast_date,
       CASE WHEN users_to_target = 0 THEN 'reached'
            WHEN daily_rate > 0 AND (users_to_target * 14 + recent - 1) // recent > 3650 THEN 'distant'
            WHEN daily_rate > 0 THEN 'forecast' ELSE 'stalled' END AS status
FROM shaped
