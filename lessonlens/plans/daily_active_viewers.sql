-- Per load day: rows, distinct non-null viewers, distinct courses, summed seconds.
SELECT day, CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT uid) AS BIGINT) AS viewers,
       CAST(count(DISTINCT course_id) AS BIGINT) AS courses,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS seconds
FROM course_activity GROUP BY day
