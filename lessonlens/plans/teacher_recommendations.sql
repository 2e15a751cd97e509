WITH rated AS (SELECT * FROM ratings WHERE day = DATE '2017-07-04'),
means AS (SELECT uid, teacher_id, avg(completion) AS m FROM rated WHERE completion IS NOT NULL GROUP BY ALL),
alike AS (
    SELECT a.uid AS u, b.uid AS v, corr(a.m, b.m) AS s FROM means a JOIN means b USING (teacher_id) WHERE a.uid <> b.uid
    GROUP BY ALL HAVING count(*) >= 2 AND max(a.m) - min(a.m) > 1e-12 AND max(b.m) - min(b.m) > 1e-12),
scores AS (
    SELECT u AS uid, teacher_id, round(sum(s * m) / sum(s), 9) AS score FROM alike JOIN means ON v = uid WHERE s > 1e-9
    GROUP BY ALL)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY score DESC, teacher_id)::INT AS rank, teacher_id, score
FROM scores ANTI JOIN rated USING (uid, teacher_id) QUALIFY rank <= 10
