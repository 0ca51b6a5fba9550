-- Every product's turnover, cumulative share and class.
WITH t AS (
  SELECT p.id, COALESCE(SUM(f.unitsSold * p.price), 0) AS turnover
  FROM product_dim p LEFT JOIN sales_fact f ON f.idProduct = p.id GROUP BY p.id),
ranked AS (
  SELECT id, turnover, SUM(turnover) OVER (ORDER BY turnover DESC, id ROWS UNBOUNDED PRECEDING) AS up_to, SUM(turnover) OVER () AS total
  FROM t WHERE turnover > 0)
SELECT t.id AS idProduct, t.turnover, CAST(r.up_to AS DOUBLE) / CAST(r.total AS DOUBLE) AS cumulative_share,
       CASE WHEN (r.up_to - r.turnover) * 100 < 80 * r.total THEN 'A' WHEN (r.up_to - r.turnover) * 100 < 95 * r.total THEN 'B' ELSE 'C' END AS class
FROM t LEFT JOIN ranked r USING (id)
