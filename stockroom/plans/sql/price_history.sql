-- Every price each product has held, and the batches between which it held.
WITH staged AS (
  SELECT DISTINCT rowKey, rowBatchId, CASE WHEN price >= 0 THEN price ELSE 0 END AS price, 1 AS step FROM product_stg
  WHERE rowKey IS NOT NULL
    AND length(COALESCE(name, '')) + length(regexp_replace(COALESCE(name, ''), '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 200
    AND length(COALESCE(category, '')) + length(regexp_replace(COALESCE(category, ''), '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 50),
held AS (SELECT * FROM staged UNION ALL SELECT rowKey, rowBatchId, price, 0 FROM product_dim WHERE rowKey IS NOT NULL),
changes AS (
  SELECT *, LAG(price) OVER (PARTITION BY rowKey ORDER BY step, rowBatchId) AS before FROM held)
SELECT rowKey, CAST(row_number() OVER w AS INT) AS version, price, rowBatchId AS from_batch, LEAD(rowBatchId) OVER w AS to_batch
FROM changes WHERE before IS DISTINCT FROM price WINDOW w AS (PARTITION BY rowKey ORDER BY step, rowBatchId)
