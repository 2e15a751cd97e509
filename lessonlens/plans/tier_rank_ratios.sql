-- Trimmed score rows per tier with their share of the tier's largest cumulative count.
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
)
SELECT r.year, r.track, r.tier, r.score, r.cum_count,
       CAST(r.cum_count AS DOUBLE) / NULLIF(CAST(b.total AS DOUBLE), 0) AS ratio
FROM rows r
JOIN blocks b USING (year, track, tier)
JOIN cut c USING (year, track)
WHERE (r.tier = '一批' AND r.score < b.top)
   OR (r.tier = '二批' AND r.score < c.c1)
   OR (r.tier = '三批' AND r.score < c.c2)
