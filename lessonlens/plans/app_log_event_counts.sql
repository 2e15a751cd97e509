-- Rows and distinct known users per load day and event.
SELECT day, event, count(*) AS rows, count(DISTINCT uid) AS users
FROM app_log
GROUP BY day, event
