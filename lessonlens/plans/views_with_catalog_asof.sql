WITH entries AS (
    SELECT course_id, day AS snapshot_day, coalesce(list_sort(list(DISTINCT term_id) FILTER (term_id IS NOT NULL)), []) AS terms,
        coalesce(list_sort(list(DISTINCT subject) FILTER (subject IS NOT NULL)), []) AS subjects,
        coalesce(bool_or(play_type = 1 AND commodity_status = 1 AND term_id BETWEEN 1 AND 8), false) AS eligible
    FROM course_snapshot GROUP BY ALL)
SELECT a.*, e.snapshot_day, e.terms, e.subjects, e.eligible
FROM course_activity a ASOF LEFT JOIN entries e ON a.course_id = e.course_id AND a.day >= e.snapshot_day
