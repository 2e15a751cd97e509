-- 2017-07-04 ratings rows of a fixed list of users.
SELECT uid, teacher_id, product_id, completion
FROM ratings
WHERE day = DATE '2017-07-04' AND uid IN (10000001, 10000002, 10000003, 10000050, 99)
