-- Distinct eligible courses per snapshot day, 0 when none is eligible.
SELECT day, CAST(count(DISTINCT CASE WHEN play_type = 1 AND commodity_status = 1 AND term_id BETWEEN 1 AND 8
                                     THEN course_id END) AS BIGINT) AS total_courses
FROM course_snapshot GROUP BY day
