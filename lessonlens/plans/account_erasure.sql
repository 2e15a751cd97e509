WITH closed AS (
    SELECT split_part(line, chr(1), 1)::BIGINT AS uid FROM user_export
    EXCEPT SELECT split_part(line, chr(1), 1)::BIGINT FROM user_export_next),
named AS (
    SELECT 'course_activity' AS table_name, uid FROM course_activity UNION ALL SELECT 'ratings', uid FROM ratings
    UNION ALL SELECT 'app_log', uid FROM app_log UNION ALL SELECT 'engagement', uid FROM engagement
    UNION ALL SELECT 'user_export', split_part(line, chr(1), 1)::BIGINT FROM user_export)
SELECT table_name, count(*) AS rows_before, count(closed.uid) AS removed_rows, count(*) - count(closed.uid) AS rows_after,
    count(DISTINCT closed.uid) AS removed_users
FROM named LEFT JOIN closed USING (uid) GROUP BY table_name
