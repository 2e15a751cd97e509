-- Distinct labelled eligible catalog rows of every snapshot day.
SELECT DISTINCT day,
    CASE term_id WHEN 1 THEN '七年级上' WHEN 2 THEN '七年级下' WHEN 3 THEN '八年级上'
                 WHEN 4 THEN '八年级下' WHEN 5 THEN '九年级上' WHEN 6 THEN '九年级下'
                 WHEN 7 THEN '中考复习' WHEN 8 THEN '初升高衔接' END AS grade,
    subject, course_id, CAST(updated_at AS DATE) AS updated_day
FROM course_snapshot
WHERE play_type = 1 AND commodity_status = 1 AND term_id BETWEEN 1 AND 8
