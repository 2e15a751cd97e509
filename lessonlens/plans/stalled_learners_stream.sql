WITH lessons AS (
    SELECT uid, start_time AS t, min(lesson_id) AS lesson_id FROM course_activity
    WHERE uid IS NOT NULL AND lesson_id IS NOT NULL AND day - start_time::DATE <= 5 GROUP BY ALL),
weeks AS (SELECT *, lead(t) OVER (PARTITION BY uid ORDER BY t) AS following FROM lessons)
SELECT uid, t AS last_lesson_at, t + INTERVAL 7 DAY AS stalled_at, lesson_id FROM weeks
WHERE (following IS NULL OR following > t + INTERVAL 7 DAY)
    AND (t + INTERVAL 7 DAY)::DATE <= (SELECT max(day) FROM course_activity) - 5
