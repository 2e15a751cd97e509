-- Regular-cohort rows counted per (gap, lessons, duration) bin.
SELECT CAST(floor(diffdays / 7.0) AS BIGINT) AS gap_bin,
       CAST(floor(lessons / 1.0) AS BIGINT) AS lesson_bin,
       CAST(floor(duration / 300.0) AS BIGINT) AS duration_bin,
       count(*) AS users
FROM engagement
WHERE diffdays > 0 AND diffdays < 9999 AND duration > 0 AND lessons IS NOT NULL
GROUP BY ALL
