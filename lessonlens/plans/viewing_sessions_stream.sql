WITH views AS (
    SELECT uid, course_id, greatest(coalesce(duration, 0), 0) AS seconds, start_time AS s, start_time + to_seconds(greatest(coalesce(duration, 0), 0)) AS e
    FROM course_activity WHERE uid IS NOT NULL AND day - start_time::DATE <= 5),
marked AS (
    SELECT *, coalesce(s >= max(e) OVER (PARTITION BY uid ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 MINUTE, true) AS begins
    FROM views),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY uid ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT uid, min(s) AS session_start, max(e) AS session_end, count(*) AS views, count(DISTINCT course_id) AS courses, sum(seconds)::BIGINT AS seconds
FROM numbered GROUP BY uid, session
