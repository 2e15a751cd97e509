-- Lowest first- and second-tier score per year and track.
SELECT year, track,
       min(score) FILTER (WHERE tier = '一批') AS tier1_cutoff,
       min(score) FILTER (WHERE tier = '二批') AS tier2_cutoff
FROM score_bands
GROUP BY year, track
