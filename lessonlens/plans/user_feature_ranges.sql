-- Minimum, maximum and range of each classifier feature.
WITH users AS (
WITH split AS (
    SELECT string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), chr(1)) AS f
    FROM user_export
)
SELECT
    CASE WHEN f[1] = '\N' THEN '0' ELSE f[1] END AS uid,
    CASE WHEN f[2] = '\N' THEN '0' ELSE f[2] END AS create_date,
    CAST(CASE WHEN f[3] = '\N' THEN '0' ELSE f[3] END AS BIGINT) AS status,
    CAST(CASE WHEN f[4] = '\N' THEN '0' ELSE f[4] END AS BIGINT) AS is_card,
    CASE WHEN f[5] = '\N' THEN '0' ELSE f[5] END AS last_time,
    CAST(CASE WHEN f[6] = '\N' THEN '0' ELSE f[6] END AS BIGINT) AS create_days,
    CAST(CASE WHEN f[7] = '\N' THEN '0' ELSE f[7] END AS BIGINT) AS login_days,
    CAST(CASE WHEN f[8] = '\N' THEN '0' ELSE f[8] END AS BIGINT) AS pv,
    CAST(CASE WHEN f[9] = '\N' THEN '0' ELSE f[9] END AS BIGINT) AS lesson_num,
    CAST(CASE WHEN f[10] = '\N' THEN '0' ELSE f[10] END AS BIGINT) AS duration_num,
    CAST(CASE WHEN f[11] = '\N' THEN '0' ELSE f[11] END AS BIGINT) AS topic_posting_num,
    CAST(CASE WHEN f[12] = '\N' THEN '0' ELSE f[12] END AS BIGINT) AS topic_up_num,
    CAST(CASE WHEN f[13] = '\N' THEN '0' ELSE f[13] END AS BIGINT) AS topic_reply_num,
    CAST(CASE WHEN f[14] = '\N' THEN '0' ELSE f[14] END AS BIGINT) AS talk_posting_num,
    CAST(CASE WHEN f[15] = '\N' THEN '0' ELSE f[15] END AS BIGINT) AS talk_up_num,
    CAST(CASE WHEN f[16] = '\N' THEN '0' ELSE f[16] END AS BIGINT) AS talk_reply_num,
    CAST(CASE WHEN f[17] = '\N' THEN '0' ELSE f[17] END AS BIGINT) AS circlepv
FROM split
)
SELECT 'status' AS feature, min(status) AS min_value, max(status) AS max_value, max(status) - min(status) AS value_range FROM users
UNION ALL
SELECT 'create_days' AS feature, min(create_days) AS min_value, max(create_days) AS max_value, max(create_days) - min(create_days) AS value_range FROM users
UNION ALL
SELECT 'login_days' AS feature, min(login_days) AS min_value, max(login_days) AS max_value, max(login_days) - min(login_days) AS value_range FROM users
UNION ALL
SELECT 'pv' AS feature, min(pv) AS min_value, max(pv) AS max_value, max(pv) - min(pv) AS value_range FROM users
UNION ALL
SELECT 'lesson_num' AS feature, min(lesson_num) AS min_value, max(lesson_num) AS max_value, max(lesson_num) - min(lesson_num) AS value_range FROM users
UNION ALL
SELECT 'duration_num' AS feature, min(duration_num) AS min_value, max(duration_num) AS max_value, max(duration_num) - min(duration_num) AS value_range FROM users
UNION ALL
SELECT 'topic_posting_num' AS feature, min(topic_posting_num) AS min_value, max(topic_posting_num) AS max_value, max(topic_posting_num) - min(topic_posting_num) AS value_range FROM users
UNION ALL
SELECT 'topic_up_num' AS feature, min(topic_up_num) AS min_value, max(topic_up_num) AS max_value, max(topic_up_num) - min(topic_up_num) AS value_range FROM users
UNION ALL
SELECT 'topic_reply_num' AS feature, min(topic_reply_num) AS min_value, max(topic_reply_num) AS max_value, max(topic_reply_num) - min(topic_reply_num) AS value_range FROM users
UNION ALL
SELECT 'talk_posting_num' AS feature, min(talk_posting_num) AS min_value, max(talk_posting_num) AS max_value, max(talk_posting_num) - min(talk_posting_num) AS value_range FROM users
UNION ALL
SELECT 'talk_up_num' AS feature, min(talk_up_num) AS min_value, max(talk_up_num) AS max_value, max(talk_up_num) - min(talk_up_num) AS value_range FROM users
UNION ALL
SELECT 'talk_reply_num' AS feature, min(talk_reply_num) AS min_value, max(talk_reply_num) AS max_value, max(talk_reply_num) - min(talk_reply_num) AS value_range FROM users
UNION ALL
SELECT 'circlepv' AS feature, min(circlepv) AS min_value, max(circlepv) AS max_value, max(circlepv) - min(circlepv) AS value_range FROM users
