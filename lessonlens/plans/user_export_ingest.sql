-- The user export parsed into 17 typed fields; a whole-field \N becomes 0.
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
