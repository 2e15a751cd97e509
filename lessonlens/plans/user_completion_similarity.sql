-- Pearson correlation of mean completion per teacher between query users and others.
WITH means AS (
    SELECT uid, teacher_id, avg(completion) AS mean
    FROM ratings
    WHERE day = DATE '2017-07-04' AND completion IS NOT NULL
    GROUP BY uid, teacher_id
)
SELECT q.uid, o.uid AS other_uid, count(*) AS common,
       covar_pop(q.mean, o.mean) / NULLIF(stddev_pop(q.mean) * stddev_pop(o.mean), 0) AS pearson
FROM means q JOIN means o ON q.teacher_id = o.teacher_id AND q.uid <> o.uid
WHERE q.uid IN (10000001, 10000002, 10000003)
GROUP BY q.uid, o.uid
HAVING count(*) >= 2
