-- Staged business numbers with no dimension row.
WITH sn AS (SELECT DISTINCT n FROM (SELECT CASE WHEN regexp_matches(trim(rowKey), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(rowKey) AS BIGINT) END AS n FROM store_dim) WHERE n IS NOT NULL),
pn AS (SELECT DISTINCT n FROM (SELECT CASE WHEN regexp_matches(trim(rowKey), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(rowKey) AS BIGINT) END AS n FROM product_dim) WHERE n IS NOT NULL),
facts AS (SELECT 'sales_stg' AS t, id, idStore, idProduct, rowBatchId FROM sales_stg
          UNION ALL SELECT 'inventory_stg', id, idStore, idProduct, rowBatchId FROM inventory_stg)
SELECT t AS "table", 'idStore' AS "column", idStore AS value, COUNT(DISTINCT id) AS n_rows, MIN(rowBatchId) AS first_batch, MAX(rowBatchId) AS last_batch
FROM facts WHERE idStore IS NOT NULL AND idStore NOT IN (SELECT n FROM sn) GROUP BY 1, 2, 3
UNION ALL
SELECT t, 'idProduct', idProduct, COUNT(DISTINCT id), MIN(rowBatchId), MAX(rowBatchId)
FROM facts WHERE idProduct IS NOT NULL AND idProduct NOT IN (SELECT n FROM pn) GROUP BY 1, 2, 3
