-- Per load day with late rows (started on an earlier day): count, largest delay, earliest start.
SELECT day, count(*) AS late_rows,
       CAST(max(day - CAST(start_time AS DATE)) AS INTEGER) AS max_late_days,
       min(start_time) AS earliest_start
FROM course_activity
WHERE CAST(start_time AS DATE) < day
GROUP BY day
