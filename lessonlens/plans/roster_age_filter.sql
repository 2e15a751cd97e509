-- Roster students aged 20.
SELECT * FROM (
    SELECT f[1] AS sid, CAST(f[2] AS INTEGER) AS age, f[3] AS yz, f[4] AS yf, f[5] AS yc,
           f[6] AS hf, f[7] AS hk
    FROM (SELECT string_split(line, ',') AS f FROM roster_csv)
) WHERE age = 20
