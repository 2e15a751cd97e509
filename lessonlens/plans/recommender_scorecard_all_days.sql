-- Scorecard of every day present on both sides, each side's means over its own rows.
WITH r AS (
    SELECT day, avg(rec_pv_rate) AS rec_pv_rate, avg(rec_course_rate) AS rec_course_rate,
           avg(rec_duration_rate) AS rec_duration_rate, avg(recall_rate) AS recall_rate,
           avg(2 * rec_course_rate * recall_rate / nullif(rec_course_rate + recall_rate, 0)) AS f_measure
    FROM rec_eval GROUP BY day
),
s AS (
    SELECT day, avg(sce_pv_rate) AS sce_pv_rate, avg(sce_course_rate) AS sce_course_rate,
           avg(sce_duration_rate) AS sce_duration_rate
    FROM scene_eval GROUP BY day
)
SELECT r.day AS report_date, rec_pv_rate, sce_pv_rate, rec_course_rate, sce_course_rate,
       rec_duration_rate, sce_duration_rate, recall_rate, f_measure
FROM r JOIN s ON r.day = s.day
