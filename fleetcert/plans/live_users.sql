-- Users not soft-deleted, with their raw country name.
WITH live AS (
    SELECT u.id, u.common_id, u.country_id, c.name AS country, u.firmware_version
    FROM users u
    LEFT JOIN country c ON c.id = u.country_id
    WHERE u.delete_date IS NULL
)
SELECT id, common_id, country_id, country, firmware_version FROM live
