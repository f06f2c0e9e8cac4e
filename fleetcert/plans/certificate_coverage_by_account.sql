-- Per account of live users: members, certified members, full coverage, main user.
WITH members AS (
    SELECT u.id, u.common_id,
           EXISTS (SELECT 1 FROM user_certificates uc WHERE uc.user_id = u.id) AS certified
    FROM users u
    WHERE u.delete_date IS NULL AND u.common_id IS NOT NULL AND u.common_id <> ''
)
SELECT common_id,
       CAST(COUNT(*) AS BIGINT) AS live_members,
       CAST(COUNT(*) FILTER (WHERE certified) AS BIGINT) AS certified_members,
       COUNT(*) = COUNT(*) FILTER (WHERE certified) AS fully_certified,
       MIN(id) AS main_user_id
FROM members
GROUP BY common_id
