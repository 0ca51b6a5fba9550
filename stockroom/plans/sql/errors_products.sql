-- Product error rows of every staged batch, on the values as landed.
WITH s AS (SELECT DISTINCT ON (id) * FROM product_stg)
SELECT 'dimProduct_stg' AS refTable, 'cost' AS refColumn, id AS refId, rowBatchId AS refRowBatchId, 'Invalid data: cost is negative or NULL' AS error FROM s WHERE cost IS NULL OR cost < 0
UNION ALL SELECT 'dimProduct_stg', 'price', id, rowBatchId, 'Invalid data: price is negative or NULL' FROM s WHERE price IS NULL OR price < 0
UNION ALL SELECT 'dimProduct_stg', 'name', id, rowBatchId, 'Invalid data: name is NULL' FROM s WHERE name IS NULL
UNION ALL SELECT 'dimProduct_stg', 'category', id, rowBatchId, 'Invalid data: category is NULL' FROM s WHERE category IS NULL
UNION ALL SELECT 'dimProduct_stg', 'name', id, rowBatchId, 'Invalid data: name is too long' FROM s WHERE length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 200
UNION ALL SELECT 'dimProduct_stg', 'category', id, rowBatchId, 'Invalid data: category is too long' FROM s WHERE length(category) + length(regexp_replace(category, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50
