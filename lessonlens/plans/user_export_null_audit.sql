-- Lines holding exactly \N in each field of the user export.
WITH split AS (
    SELECT string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), chr(1)) AS f
    FROM user_export
)
SELECT 'uid' AS field, count(*) FILTER (WHERE f[1] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'create_date' AS field, count(*) FILTER (WHERE f[2] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'status' AS field, count(*) FILTER (WHERE f[3] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'is_card' AS field, count(*) FILTER (WHERE f[4] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'last_time' AS field, count(*) FILTER (WHERE f[5] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'create_days' AS field, count(*) FILTER (WHERE f[6] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'login_days' AS field, count(*) FILTER (WHERE f[7] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'pv' AS field, count(*) FILTER (WHERE f[8] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'lesson_num' AS field, count(*) FILTER (WHERE f[9] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'duration_num' AS field, count(*) FILTER (WHERE f[10] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'topic_posting_num' AS field, count(*) FILTER (WHERE f[11] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'topic_up_num' AS field, count(*) FILTER (WHERE f[12] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'topic_reply_num' AS field, count(*) FILTER (WHERE f[13] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'talk_posting_num' AS field, count(*) FILTER (WHERE f[14] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'talk_up_num' AS field, count(*) FILTER (WHERE f[15] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'talk_reply_num' AS field, count(*) FILTER (WHERE f[16] = '\N') AS null_markers, count(*) AS lines FROM split
UNION ALL
SELECT 'circlepv' AS field, count(*) FILTER (WHERE f[17] = '\N') AS null_markers, count(*) AS lines FROM split
