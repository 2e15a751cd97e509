-- Per day: rows and the mean of each recommender rate, nulls skipped.
SELECT day, CAST(count(*) AS BIGINT) AS rows, avg(rec_pv_rate) AS rec_pv_rate, avg(rec_course_rate) AS rec_course_rate,
       avg(rec_duration_rate) AS rec_duration_rate, avg(recall_rate) AS recall_rate
FROM rec_eval GROUP BY day
