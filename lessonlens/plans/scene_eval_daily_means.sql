-- Per day: rows and the mean of each scene rate, nulls skipped.
SELECT day, CAST(count(*) AS BIGINT) AS rows, avg(sce_pv_rate) AS sce_pv_rate, avg(sce_course_rate) AS sce_course_rate,
       avg(sce_duration_rate) AS sce_duration_rate
FROM scene_eval GROUP BY day
