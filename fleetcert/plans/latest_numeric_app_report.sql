-- Every user's newest app report whose version is digit groups joined by dots.
WITH latest AS (
    SELECT user_id, id, app_version, os, ts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, id DESC) AS rn
        FROM app_util_info
        WHERE regexp_full_match(app_version, '[0-9]+(\.[0-9]+)*')
    )
    WHERE rn = 1
)
SELECT user_id, id, app_version, os, ts FROM latest
