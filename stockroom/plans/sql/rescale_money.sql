-- Product money in whole units, halves away from zero.
SELECT id, rowKey, CAST(round(cost, 0) AS DECIMAL(18,0)) AS cost, CAST(round(price, 0) AS DECIMAL(18,0)) AS price
FROM product_dim
