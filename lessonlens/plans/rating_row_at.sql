-- The second row of the 2017-07-04 ratings snapshot in a fixed order.
SELECT teacher_id, uid, completion
FROM ratings
WHERE day = DATE '2017-07-04'
ORDER BY uid, teacher_id, product_id, completion NULLS FIRST
LIMIT 1 OFFSET 1
