-- Users connected through shared normalised device numbers, by repeated minimum-label propagation.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT user_id,
           NULLIF(upper(trim(device_number, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS number
    FROM device
),
links AS (
    SELECT DISTINCT a.user_id AS u, b.user_id AS v
    FROM holdings a
    JOIN holdings b ON a.number = b.number AND a.user_id <> b.user_id
    WHERE a.number IS NOT NULL
),
reach(u, v) AS (
    SELECT u, v FROM links
    UNION
    SELECT r.u, l.v FROM reach r JOIN links l ON l.u = r.v
),
groups AS (
    SELECT u AS user_id, LEAST(u, MIN(v)) AS group_id FROM reach GROUP BY u
)
SELECT g.user_id, g.group_id,
       CAST(COUNT(*) OVER (PARTITION BY g.group_id) AS BIGINT) AS group_size,
       CAST((SELECT COUNT(DISTINCT h.number) FROM holdings h JOIN groups g2 ON g2.user_id = h.user_id
             WHERE g2.group_id = g.group_id AND h.number IS NOT NULL) AS BIGINT) AS devices
FROM groups g
