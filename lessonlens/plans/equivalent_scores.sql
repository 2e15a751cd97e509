WITH ranks AS (
    SELECT year, track, score, max(cum_count) AS rank FROM score_bands GROUP BY ALL HAVING max(cum_count) IS NOT NULL)
SELECT r.year, r.track, r.score, r.rank, max(p.score) FILTER (WHERE p.rank >= r.rank) AS previous_score
FROM ranks r JOIN ranks p ON p.year = r.year - 1 AND p.track = r.track
GROUP BY ALL
