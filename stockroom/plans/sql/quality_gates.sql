-- Per entity and staged batch, whether any row fails the quality gate.
WITH p AS (SELECT DISTINCT ON (id) * FROM product_stg),
st AS (SELECT DISTINCT ON (id) * FROM store_stg),
s AS (SELECT DISTINCT ON (id) * FROM sales_stg),
pn AS (SELECT n FROM (SELECT CASE WHEN regexp_matches(trim(rowKey), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(rowKey) AS BIGINT) END AS n FROM product_dim) WHERE n IS NOT NULL GROUP BY n),
g AS (
  SELECT 'product' AS entity, rowBatchId, COUNT(*) FILTER (WHERE cost IS NULL OR price IS NULL OR cost < 0 OR price < 0 OR name IS NULL OR category IS NULL) AS v FROM p GROUP BY 2
  UNION ALL SELECT 'store', rowBatchId, COUNT(*) FILTER (WHERE name IS NULL OR city IS NULL OR location IS NULL) FROM st GROUP BY 2
  UNION ALL SELECT 'sales', s.rowBatchId, COUNT(*) FILTER (WHERE pn.n IS NULL OR s.unitsSold IS NULL) FROM s LEFT JOIN pn ON s.idProduct = pn.n GROUP BY 2)
SELECT entity, rowBatchId, v > 0 AS has_violations, v AS violating_rows FROM g
