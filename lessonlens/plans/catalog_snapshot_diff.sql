-- Courses added, removed, kept and edited between each snapshot day and the previous one.
WITH days AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous_day FROM (SELECT DISTINCT day FROM course_snapshot)),
per_course AS (SELECT day, course_id, max(updated_at) AS last_edit FROM course_snapshot GROUP BY day, course_id)
SELECT d.day, d.previous_day,
       CAST((SELECT count(*) FROM per_course c WHERE c.day = d.day
             AND c.course_id NOT IN (SELECT course_id FROM per_course p WHERE p.day = d.previous_day)) AS BIGINT) AS added,
       CAST((SELECT count(*) FROM per_course p WHERE p.day = d.previous_day
             AND p.course_id NOT IN (SELECT course_id FROM per_course c WHERE c.day = d.day)) AS BIGINT) AS removed,
       CAST((SELECT count(*) FROM per_course c JOIN per_course p ON p.course_id = c.course_id
             WHERE c.day = d.day AND p.day = d.previous_day) AS BIGINT) AS kept,
       CAST((SELECT count(*) FROM per_course c JOIN per_course p ON p.course_id = c.course_id
             WHERE c.day = d.day AND p.day = d.previous_day AND c.last_edit > p.last_edit) AS BIGINT) AS edited
FROM days d WHERE d.previous_day IS NOT NULL
