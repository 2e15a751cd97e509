WITH courses AS (
    SELECT DISTINCT course_id FROM course_snapshot
    WHERE day = DATE '2017-07-04' AND play_type = 1 AND commodity_status = 1 AND term_id BETWEEN 1 AND 8),
viewers AS (SELECT DISTINCT course_id, uid FROM course_activity JOIN courses USING (course_id) WHERE uid IS NOT NULL),
totals AS (SELECT course_id, count(*) AS n FROM viewers GROUP BY 1),
pairs AS (
    SELECT a.course_id, b.course_id AS other_course_id, count(*) AS shared_viewers
    FROM viewers a JOIN viewers b ON a.uid = b.uid AND a.course_id <> b.course_id GROUP BY 1, 2),
alike AS (
    SELECT p.*, shared_viewers / (t.n + o.n - shared_viewers) AS similarity
    FROM pairs p JOIN totals t ON t.course_id = p.course_id JOIN totals o ON o.course_id = p.other_course_id)
SELECT course_id, row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, other_course_id) AS rank,
    other_course_id, shared_viewers, similarity
FROM alike QUALIFY rank <= 10
