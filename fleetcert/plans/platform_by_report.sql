-- Platform class of every app report from its free-text OS.
SELECT l.id, l.user_id, l.os, CASE WHEN lower(l.os) LIKE '%ios%' OR lower(l.os) LIKE '%apple%' THEN 'iOS' WHEN lower(l.os) LIKE '%android%' THEN 'Android' ELSE 'Unknown' END AS device_type
FROM app_util_info l
