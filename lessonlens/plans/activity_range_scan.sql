-- Viewing records loaded 2017-06-01..2017-06-30, whatever their start time.
SELECT uid, course_id, lesson_id, duration, start_time, day FROM course_activity
WHERE day BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'
