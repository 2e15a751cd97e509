-- Engagement rows with positive duration, labelled regular or never-started.
SELECT uid, diffdays, lessons, duration,
       CASE WHEN diffdays = 9999 THEN 'never' ELSE 'regular' END AS cohort
FROM engagement
WHERE duration > 0 AND ((diffdays > 0 AND diffdays < 9999) OR diffdays = 9999)
