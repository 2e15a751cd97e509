WITH before AS (SELECT * FROM ratings WHERE day = DATE '2017-07-03'),
means AS (SELECT uid, teacher_id, avg(completion) AS m FROM before WHERE completion IS NOT NULL GROUP BY ALL),
alike AS (
    SELECT a.uid AS u, b.uid AS v, corr(a.m, b.m) AS s FROM means a JOIN means b USING (teacher_id) WHERE a.uid <> b.uid
    GROUP BY ALL HAVING count(*) >= 2 AND max(a.m) - min(a.m) > 1e-12 AND max(b.m) - min(b.m) > 1e-12),
scores AS (
    SELECT u AS uid, teacher_id, round(sum(s * m) / sum(s), 9) AS score FROM alike JOIN means ON v = uid WHERE s > 1e-9
    GROUP BY ALL),
given AS (
    SELECT uid, teacher_id FROM scores ANTI JOIN before USING (uid, teacher_id)
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY score DESC, teacher_id) <= 10),
new AS (SELECT DISTINCT uid, teacher_id FROM ratings ANTI JOIN before USING (uid, teacher_id) WHERE day = DATE '2017-07-04'),
counts AS (
    SELECT uid, (SELECT count(*) FROM given g WHERE g.uid = n.uid) AS recommended, count(*) AS new_teachers,
        count(*) FILTER (EXISTS (FROM given g WHERE g.uid = n.uid AND g.teacher_id = n.teacher_id)) AS hits
    FROM new n GROUP BY uid)
SELECT *, hits / nullif(recommended, 0) AS precision, hits / new_teachers AS recall,
    2 * precision * recall / nullif(precision + recall, 0) AS f_measure
FROM counts
