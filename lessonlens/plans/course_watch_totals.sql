-- Per course: rows, distinct non-null viewers, summed seconds and the latest load day.
SELECT course_id, count(*) AS views, count(DISTINCT uid) AS viewers,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS seconds, max(day) AS last_day
FROM course_activity GROUP BY course_id
