-- Per teacher in the 2017-07-04 ratings snapshot: rows, raters, rated rows, mean completion.
SELECT teacher_id, count(*) AS rows, count(DISTINCT uid) AS raters, count(completion) AS rated,
       avg(completion) AS mean_completion
FROM ratings
WHERE day = DATE '2017-07-04'
GROUP BY teacher_id
