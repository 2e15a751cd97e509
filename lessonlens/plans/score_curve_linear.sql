-- Straight-line fit of rank share on score per tier block, predicted on every integer score.
WITH rows AS (SELECT DISTINCT * FROM score_bands),
blocks AS (
    SELECT year, track, tier, max(cum_count) AS total, max(score) AS top
    FROM rows GROUP BY year, track, tier
),
cut AS (
    SELECT year, track,
           min(score) FILTER (WHERE tier = '一批') AS c1,
           min(score) FILTER (WHERE tier = '二批') AS c2
    FROM rows GROUP BY year, track
),
points AS (
    SELECT r.year, r.track, r.tier, r.score,
           CAST(r.cum_count AS DOUBLE) / NULLIF(CAST(b.total AS DOUBLE), 0) AS ratio
    FROM rows r
    JOIN blocks b USING (year, track, tier)
    JOIN cut c USING (year, track)
    WHERE (r.tier = '一批' AND r.score < b.top)
       OR (r.tier = '二批' AND r.score < c.c1)
       OR (r.tier = '三批' AND r.score < c.c2)
),
fits AS (
    SELECT year, track, tier, regr_slope(ratio, score) AS b, regr_intercept(ratio, score) AS a
    FROM points WHERE ratio IS NOT NULL
    GROUP BY year, track, tier
    HAVING count(DISTINCT score) >= 2
),
bounds AS (SELECT year, track, tier, min(score) AS lo, max(score) AS hi FROM points GROUP BY ALL)
SELECT f.year, f.track, f.tier, CAST(g.score AS INTEGER) AS score, f.a + f.b * g.score AS fitted
FROM fits f JOIN bounds USING (year, track, tier),
     LATERAL (SELECT unnest(range(lo, hi + 1)) AS score) g
