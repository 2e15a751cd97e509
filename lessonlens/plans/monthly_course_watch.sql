-- Per (yyyy-MM of the load day, course): rows, distinct non-null viewers, summed seconds.
SELECT strftime(day, '%Y-%m') AS month, course_id, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT uid) AS BIGINT) AS viewers, CAST(coalesce(sum(duration), 0) AS BIGINT) AS seconds
FROM course_activity GROUP BY 1, 2
