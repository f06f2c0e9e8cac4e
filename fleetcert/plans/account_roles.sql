-- Role of each live user in their account, ranked by id, and the account size.
SELECT id AS user_id,
       common_id,
       CASE WHEN common_id IS NULL OR common_id = '' THEN 'SingleUser'
            WHEN row_number() OVER (PARTITION BY common_id ORDER BY id) = 1 THEN 'MainUser'
            WHEN row_number() OVER (PARTITION BY common_id ORDER BY id) = 2 THEN '2ndUser'
            ELSE 'Other' END AS user_type,
       CASE WHEN common_id IS NULL OR common_id = '' THEN NULL
            ELSE CAST(COUNT(*) OVER (PARTITION BY common_id) AS BIGINT) END AS account_size
FROM users
WHERE delete_date IS NULL
