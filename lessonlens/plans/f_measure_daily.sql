-- Per day: rows with a defined F-measure and the mean of 2pr/(p+r) over them.
SELECT day, CAST(count(f) AS BIGINT) AS scored_rows, avg(f) AS f_measure
FROM (SELECT day, 2 * rec_course_rate * recall_rate / nullif(rec_course_rate + recall_rate, 0) AS f FROM rec_eval)
GROUP BY day
