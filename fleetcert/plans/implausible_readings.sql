-- Per user and measure type: implausible or missing readings among distinct readings.
WITH readings AS (
    SELECT DISTINCT photo_metadata_id, measure_type, value FROM photo_measures
),
joined AS (
    SELECT p.user_id, r.measure_type,
           r.value IS NULL
           OR (r.measure_type = 'SYS' AND NOT r.value BETWEEN 60 AND 260)
           OR (r.measure_type = 'DIA' AND NOT r.value BETWEEN 30 AND 160)
           OR (r.measure_type = 'PULSE' AND NOT r.value BETWEEN 25 AND 240) AS bad
    FROM readings r
    JOIN photo_metadata p ON p.id = r.photo_metadata_id
    WHERE p.user_id IS NOT NULL
)
SELECT user_id, measure_type,
       CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS implausible,
       CAST(COUNT(*) AS BIGINT) AS readings
FROM joined
GROUP BY user_id, measure_type
HAVING COUNT(*) FILTER (WHERE bad) > 0
