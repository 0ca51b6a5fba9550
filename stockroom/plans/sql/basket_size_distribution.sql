-- Baskets per number of items, with their share.
WITH b AS (SELECT f.receipt, CAST(SUM(f.unitsSold) AS BIGINT) AS total_items
           FROM sales_fact f JOIN product_dim p ON f.idProduct = p.id GROUP BY f.receipt)
SELECT total_items, COUNT(*) AS n_baskets, COUNT(*) / (SELECT CAST(COUNT(*) AS DOUBLE) FROM b) AS share
FROM b GROUP BY total_items
