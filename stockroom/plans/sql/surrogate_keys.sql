-- New staged product keys numbered after the largest published id, in code-point order.
WITH k AS (SELECT DISTINCT rowKey FROM product_stg WHERE rowKey IS NOT NULL
           EXCEPT SELECT rowKey FROM product_dim WHERE rowKey IS NOT NULL)
SELECT rowKey, CAST((SELECT COALESCE(MAX(id), 0) FROM product_dim)
                    + row_number() OVER (ORDER BY rowKey COLLATE "C") AS BIGINT) AS id
FROM k
