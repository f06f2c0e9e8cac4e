-- Per user: photos uploaded more than 24 hours after being taken, and the largest delay.
SELECT user_id,
       CAST(COUNT(*) AS BIGINT) AS late_photos,
       CAST(MAX((epoch_us(upload_ts) - epoch_us(create_ts)) // 1000000) AS BIGINT) AS max_delay_seconds
FROM photo_metadata
WHERE user_id IS NOT NULL AND upload_ts > create_ts + INTERVAL 24 HOUR
GROUP BY user_id
