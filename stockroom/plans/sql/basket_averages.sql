-- Mean basket turnover, mean of per-basket price per item, mean items per basket.
WITH b AS (
  SELECT f.receipt, SUM(f.unitsSold * p.price) AS t, SUM(f.unitsSold) AS i
  FROM sales_fact f JOIN product_dim p ON f.idProduct = p.id GROUP BY f.receipt)
SELECT AVG(CAST(t AS DOUBLE)) AS avg_turnover,
       AVG(CASE WHEN i <> 0 THEN CAST(t AS DOUBLE) / CAST(i AS DOUBLE) END) AS avg_price_per_item,
       AVG(CAST(i AS DOUBLE)) AS avg_items_per_basket
FROM b
