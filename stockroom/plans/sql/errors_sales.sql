-- Sales error rows of every staged batch, judged against the given dimensions and calendar.
WITH s AS (SELECT DISTINCT ON (id) * FROM sales_stg),
sn AS (SELECT n, MIN(id) AS sid FROM (SELECT CASE WHEN regexp_matches(trim(rowKey), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(rowKey) AS BIGINT) END AS n, id FROM store_dim) WHERE n IS NOT NULL GROUP BY n),
pn AS (SELECT n, MIN(id) AS pid FROM (SELECT CASE WHEN regexp_matches(trim(rowKey), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(rowKey) AS BIGINT) END AS n, id FROM product_dim) WHERE n IS NOT NULL GROUP BY n),
cd AS (SELECT date, MIN(datekey) AS dk FROM calendar_days WHERE date IS NOT NULL GROUP BY date),
r AS (SELECT s.*, sn.sid AS store_id, pn.pid AS product_id, cd.dk AS datekey
      FROM s LEFT JOIN sn ON s.idStore = sn.n LEFT JOIN pn ON s.idProduct = pn.n LEFT JOIN cd ON s.idCalender = cd.date),
e AS (
  SELECT 'factSales_stg' AS refTable, 'idProduct' AS refColumn, id AS refId, rowBatchId AS refRowBatchId, 'Invalid data: idProduct does not exist in dimProduct' AS error FROM r WHERE product_id IS NULL
  UNION ALL SELECT 'factSales_stg', 'idStore', id, rowBatchId, 'Invalid data: idStore does not exist in dimStores' FROM r WHERE store_id IS NULL
  UNION ALL SELECT 'factSales_stg', 'idCalender', id, rowBatchId, 'Invalid data: idCalender does not exist in dimCalender' FROM r WHERE datekey IS NULL
  UNION ALL SELECT 'factSales_stg', 'unitsSold', id, rowBatchId, 'Invalid data: unitsSold is NULL' FROM r WHERE unitsSold IS NULL
  UNION ALL SELECT 'factSales_stg', 'receipt', id, rowBatchId, 'Invalid data: receipt is NULL' FROM r WHERE receipt IS NULL
  UNION ALL SELECT 'factSales_stg', 'receipt', id, rowBatchId, 'Invalid data: receipt is too long' FROM r
            WHERE length(receipt) + length(regexp_replace(receipt, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 20)
SELECT * FROM e
