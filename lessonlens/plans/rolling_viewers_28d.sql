SELECT d.day::DATE AS day,
    (SELECT count(DISTINCT uid) FROM course_activity a WHERE a.day BETWEEN d.day::DATE - 27 AND d.day::DATE) AS viewers_28d
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM course_activity) d
