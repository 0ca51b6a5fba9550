-- Stock error rows of every staged batch, judged against the given dimensions.
WITH s AS (SELECT DISTINCT ON (id) * FROM inventory_stg),
sn AS (SELECT n, MIN(id) AS sid FROM (SELECT CASE WHEN regexp_matches(trim(rowKey), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(rowKey) AS BIGINT) END AS n, id FROM store_dim) WHERE n IS NOT NULL GROUP BY n),
pn AS (SELECT n, MIN(id) AS pid FROM (SELECT CASE WHEN regexp_matches(trim(rowKey), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(rowKey) AS BIGINT) END AS n, id FROM product_dim) WHERE n IS NOT NULL GROUP BY n),
r AS (SELECT s.*, sn.sid AS store_id, pn.pid AS product_id FROM s LEFT JOIN sn ON s.idStore = sn.n LEFT JOIN pn ON s.idProduct = pn.n)
SELECT 'factInventory_stg' AS refTable, 'idStore' AS refColumn, id AS refId, rowBatchId AS refRowBatchId, 'Invalid data: idStore does not exist in dimStores' AS error FROM r WHERE store_id IS NULL
UNION ALL SELECT 'factInventory_stg', 'idProduct', id, rowBatchId, 'Invalid data: idProduct does not exist in dimProduct' FROM r WHERE product_id IS NULL
UNION ALL SELECT 'factInventory_stg', 'inStock', id, rowBatchId, 'Invalid data: inStock is NULL' FROM r WHERE inStock IS NULL
