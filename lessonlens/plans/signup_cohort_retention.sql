WITH users AS (
    SELECT split_part(line, chr(1), 1)::BIGINT AS uid, min(split_part(line, chr(1), 2)::DATE) AS signup FROM user_export GROUP BY 1),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH))::DATE AS month FROM course_activity),
cohorts AS (SELECT date_trunc('month', signup)::DATE AS cohort, count(*) AS users FROM users GROUP BY 1),
active AS (
    SELECT date_trunc('month', signup)::DATE AS cohort, date_trunc('month', start_time)::DATE AS month, count(DISTINCT uid) AS n
    FROM course_activity JOIN users USING (uid) WHERE start_time >= signup GROUP BY 1, 2)
SELECT cohort, month, users, coalesce(n, 0) AS active_users, coalesce(n, 0) / users AS retention
FROM cohorts JOIN months ON month >= cohort LEFT JOIN active USING (cohort, month)
