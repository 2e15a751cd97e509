-- Nearest enrolled person of every distinct face, flagged within distance 0.6.
WITH faces AS (SELECT DISTINCT ON (image_id, face_pos) image_id, face_pos, embedding FROM face_encodings),
pairs AS (
    SELECT f.image_id, f.face_pos, e.person_id,
           sqrt(list_sum(list_transform(list_zip(f.embedding, e.embedding),
                                        lambda x: (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE)) ^ 2))) AS distance
    FROM faces f, enrolled_faces e
    WHERE f.embedding IS NOT NULL
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY image_id, face_pos ORDER BY distance, person_id) AS rk
    FROM pairs
)
SELECT f.image_id, f.face_pos,
       CASE WHEN b.distance <= 0.6 THEN b.person_id END AS person_id,
       b.distance,
       coalesce(b.distance <= 0.6, false) AS matched
FROM faces f LEFT JOIN best b ON f.image_id = b.image_id AND f.face_pos = b.face_pos AND b.rk = 1
