-- For three query users, other users sharing teachers and how many.
WITH pairs AS (SELECT DISTINCT uid, teacher_id FROM ratings WHERE day = DATE '2017-07-04')
SELECT q.uid, o.uid AS other_uid, count(*) AS shared_teachers
FROM pairs q JOIN pairs o ON q.teacher_id = o.teacher_id AND q.uid <> o.uid
WHERE q.uid IN (10000001, 10000002, 10000003)
GROUP BY q.uid, o.uid
