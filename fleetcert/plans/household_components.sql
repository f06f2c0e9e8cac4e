-- Households: users linked by normalised account number or shared device number, closed transitively.
WITH RECURSIVE accounts AS (
    SELECT id AS user_id,
           NULLIF(regexp_replace(trim(common_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^0+', ''), '') AS account
    FROM users
),
holdings AS (
    SELECT DISTINCT d.user_id,
           NULLIF(upper(trim(d.device_number, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS number
    FROM device d
    WHERE EXISTS (SELECT 1 FROM users u WHERE u.id = d.user_id)
),
links AS (
    SELECT a.user_id AS u, b.user_id AS v
    FROM accounts a JOIN accounts b ON a.account = b.account AND a.user_id <> b.user_id
    UNION
    SELECT a.user_id, b.user_id
    FROM holdings a JOIN holdings b ON a.number = b.number AND a.user_id <> b.user_id
),
reach(u, v) AS (
    SELECT u, v FROM links
    UNION
    SELECT r.u, l.v FROM reach r JOIN links l ON l.u = r.v
),
households AS (
    SELECT u AS user_id, LEAST(u, MIN(v)) AS household_id FROM reach GROUP BY u
)
SELECT h.user_id, h.household_id,
       CAST(COUNT(*) OVER (PARTITION BY h.household_id) AS BIGINT) AS members,
       CAST((SELECT COUNT(DISTINCT a.account) FROM accounts a JOIN households h2 ON h2.user_id = a.user_id
             WHERE h2.household_id = h.household_id) AS BIGINT) AS accounts
FROM households h
