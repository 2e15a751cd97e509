-- Users of the 2017-07-04 ratings snapshot with row, teacher and rated counts.
SELECT uid, count(*) AS rows, count(DISTINCT teacher_id) AS teachers, count(completion) AS rated
FROM ratings
WHERE day = DATE '2017-07-04'
GROUP BY uid
