-- Rank-sum test of readings within 30 days of firmware updates, from average ranks.
WITH syncs AS (
    SELECT device_id, firmware_version AS to_version, sync_ts AS at,
           lag(firmware_version) OVER (PARTITION BY device_id ORDER BY sync_ts, id) AS from_version
    FROM device_sync
    WHERE firmware_version IS NOT NULL AND sync_ts IS NOT NULL
),
near AS (
    SELECT s.from_version, s.to_version, m.measure_type, m.value, p.create_ts >= s.at AS later
    FROM syncs s
    JOIN device d ON d.id = s.device_id
    JOIN photo_metadata p ON p.user_id = d.user_id
        AND p.create_ts >= s.at - INTERVAL 720 HOUR AND p.create_ts < s.at + INTERVAL 720 HOUR
    JOIN (SELECT DISTINCT * FROM photo_measures WHERE value IS NOT NULL) m ON m.photo_metadata_id = p.id
    WHERE s.from_version <> s.to_version
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY from_version, to_version, measure_type ORDER BY value)
              + (COUNT(*) OVER (PARTITION BY from_version, to_version, measure_type, value) - 1) / 2.0 AS r,
           COUNT(*) OVER (PARTITION BY from_version, to_version, measure_type, value) AS t
    FROM near
),
sums AS (
    SELECT from_version, to_version, measure_type,
           CAST(COUNT(*) FILTER (WHERE NOT later) AS DOUBLE) AS b, CAST(COUNT(*) FILTER (WHERE later) AS DOUBLE) AS a,
           SUM(r) FILTER (WHERE later) AS ranks, SUM(CAST(t AS DOUBLE) * t - 1) AS ties
    FROM ranked
    GROUP BY ALL
)
SELECT from_version, to_version, measure_type, CAST(b AS BIGINT), CAST(a AS BIGINT),
       (ranks - a * (a + 1) / 2) / (a * b),
       CASE WHEN ties < (a + b) * ((a + b) * (a + b) - 1)
            THEN (ranks - a * (a + b + 1) / 2) / sqrt(a * b / 12 * (a + b + 1 - ties / ((a + b) * (a + b - 1)))) END
FROM sums
WHERE a > 0 AND b > 0
