-- Each snapshot that begins a run of a version, with the first later snapshot that lacks it.
WITH versions AS (SELECT DISTINCT * FROM course_snapshot),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM course_snapshot)),
same AS (SELECT *, hash(course_id, term_id, subject, play_type, commodity_status, updated_at) AS version FROM versions)
SELECT s.course_id, s.term_id, s.subject, s.play_type, s.commodity_status, s.updated_at, s.day AS valid_from,
    (SELECT min(d.day) FROM days d WHERE d.day > s.day
     AND NOT EXISTS (SELECT 1 FROM same o WHERE o.version = s.version AND o.day = d.day)) AS valid_to
FROM same s JOIN days USING (day)
WHERE NOT EXISTS (SELECT 1 FROM same o WHERE o.version = s.version AND o.day = days.before)
