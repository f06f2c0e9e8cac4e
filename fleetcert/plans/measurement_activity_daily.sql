-- Per photo day: photos, photos with a measure, distinct measuring users.
WITH flagged AS (
    SELECT p.user_id, CAST(p.create_ts AS DATE) AS d,
           EXISTS (SELECT 1 FROM photo_measures m WHERE m.photo_metadata_id = p.id) AS measured
    FROM photo_metadata p
)
SELECT d AS date,
       CAST(COUNT(*) AS BIGINT) AS photos,
       CAST(COUNT(*) FILTER (WHERE measured) AS BIGINT) AS measured_photos,
       CAST(COUNT(DISTINCT CASE WHEN measured THEN user_id END) AS BIGINT) AS measuring_users
FROM flagged
GROUP BY d
