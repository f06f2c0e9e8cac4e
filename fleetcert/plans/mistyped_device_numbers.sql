-- Pairs of normalised device numbers one edit apart, with the users of each and of both.
WITH held AS (
    SELECT DISTINCT user_id, upper(trim(device_number, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS number
    FROM device
    WHERE trim(device_number, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
),
numbers AS (
    SELECT number, COUNT(DISTINCT user_id) AS users FROM held GROUP BY number
)
SELECT a.number, b.number, a.users, b.users,
       (SELECT COUNT(*) FROM held x JOIN held y ON x.user_id = y.user_id WHERE x.number = a.number AND y.number = b.number)
FROM numbers a
JOIN numbers b ON a.number < b.number AND abs(length(a.number) - length(b.number)) < 2 AND levenshtein(a.number, b.number) = 1
