-- Per load day: repeats (rows minus distinct rows), nulls, courses absent from every
-- snapshot, and late rows whose view started on an earlier day.
WITH distinct_rows AS (
    SELECT day, count(*) AS n FROM (SELECT DISTINCT uid, course_id, lesson_id, duration, start_time, day
                                    FROM course_activity) GROUP BY day
),
known AS (SELECT DISTINCT course_id FROM course_snapshot)
SELECT a.day, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - max(d.n) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE uid IS NULL) AS BIGINT) AS null_uid,
       CAST(count(*) FILTER (WHERE lesson_id IS NULL) AS BIGINT) AS null_lesson,
       CAST(count(*) FILTER (WHERE duration IS NULL) AS BIGINT) AS null_duration,
       CAST(count(*) FILTER (WHERE a.course_id NOT IN (SELECT course_id FROM known)) AS BIGINT) AS unknown_course,
       CAST(count(*) FILTER (WHERE CAST(start_time AS DATE) < a.day) AS BIGINT) AS late_rows,
       CAST(coalesce(max(a.day - CAST(start_time AS DATE)) FILTER (WHERE CAST(start_time AS DATE) < a.day), 0)
            AS INTEGER) AS max_late_days
FROM course_activity a JOIN distinct_rows d ON d.day = a.day
GROUP BY a.day
