WITH views AS (
    SELECT course_id, uid, start_time AS s, start_time + to_seconds(duration) AS e
    FROM course_activity WHERE uid IS NOT NULL AND duration > 0),
days AS (SELECT *, unnest(generate_series(s::DATE, (e - INTERVAL 1 MICROSECOND)::DATE, INTERVAL 1 DAY))::DATE AS watch_day FROM views),
cut AS (SELECT DISTINCT course_id, uid, watch_day, greatest(s, watch_day::TIMESTAMP) AS s, e FROM days),
instants AS (SELECT DISTINCT course_id, watch_day, s AS instant FROM cut),
watching AS (
    SELECT course_id, watch_day, instant, count(DISTINCT uid) AS viewers
    FROM instants JOIN cut USING (course_id, watch_day) WHERE cut.s <= instant AND instant < cut.e GROUP BY ALL)
SELECT course_id, watch_day, viewers AS peak_viewers, instant AS peak_at
FROM watching QUALIFY row_number() OVER (PARTITION BY course_id, watch_day ORDER BY viewers DESC, instant) = 1
