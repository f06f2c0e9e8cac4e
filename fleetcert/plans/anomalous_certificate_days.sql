-- Certificate rows per day up to 2026-01-22, scored against the mean and spread of the 28 days before.
WITH dated AS (
    SELECT CAST(created_at AS DATE) AS d
    FROM user_certificates
    WHERE created_at IS NOT NULL AND created_at < TIMESTAMP '2026-01-23 00:00:00'
),
days AS (
    SELECT CAST(x AS DATE) AS date
    FROM generate_series((SELECT MIN(d) FROM dated), DATE '2026-01-22', INTERVAL 1 DAY) AS g(x)
),
series AS (
    SELECT days.date, CAST(COUNT(dated.d) AS BIGINT) AS certificate_rows
    FROM days
    LEFT JOIN dated ON dated.d = days.date
    GROUP BY days.date
),
scored AS (
    SELECT date, certificate_rows,
           AVG(certificate_rows) OVER w AS expected_rows,
           STDDEV_SAMP(certificate_rows) OVER w AS spread,
           COUNT(*) OVER w AS history
    FROM series
    WINDOW w AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
z AS (
    SELECT date, certificate_rows, expected_rows,
           CASE WHEN history >= 7
                THEN (certificate_rows - expected_rows) / GREATEST(COALESCE(spread, 0), 1) END AS z_score
    FROM scored
)
SELECT date, certificate_rows, CAST(expected_rows AS DOUBLE) AS expected_rows, CAST(z_score AS DOUBLE) AS z_score,
       CASE WHEN z_score >= 3 THEN 'surge' WHEN z_score <= -3 THEN 'drop' END AS anomaly,
       COALESCE(z_score >= 3 OR z_score <= -3, FALSE) AS is_anomalous
FROM z
