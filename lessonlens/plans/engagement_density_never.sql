-- Never-started users with positive duration per (lessons, duration) bin.
SELECT CAST(floor(lessons / 1.0) AS BIGINT) AS lesson_bin,
       CAST(floor(duration / 300.0) AS BIGINT) AS duration_bin,
       count(*) AS users
FROM engagement
WHERE diffdays = 9999 AND duration > 0 AND lessons IS NOT NULL
GROUP BY ALL
