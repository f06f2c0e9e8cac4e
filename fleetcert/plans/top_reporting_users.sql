-- The 20 top-ranked users by app report count, ties at the boundary kept.
WITH c AS (
    SELECT user_id, COUNT(*) AS reports FROM app_util_info GROUP BY user_id
),
r AS (
    SELECT user_id, CAST(reports AS BIGINT) AS reports,
           CAST(reports AS DOUBLE) / (SELECT COUNT(*) FROM app_util_info) AS share,
           CAST(RANK() OVER (ORDER BY reports DESC) AS INTEGER) AS rank
    FROM c
)
SELECT * FROM r WHERE rank <= 20
