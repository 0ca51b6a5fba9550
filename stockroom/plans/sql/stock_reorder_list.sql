-- Pairs whose stock does not last 14 days at the last 28 days' sales rate.
WITH dated AS (SELECT f.idStore, f.idProduct, f.unitsSold, c.date FROM sales_fact f JOIN calendar_days c ON f.idCalender = c.datekey),
recent AS (SELECT idStore, idProduct, SUM(unitsSold) AS u FROM dated
           WHERE date > (SELECT MAX(date) FROM dated) - INTERVAL 28 DAY GROUP BY 1, 2),
stock AS (SELECT idStore, idProduct, SUM(inStock) AS s FROM inventory_fact GROUP BY 1, 2)
SELECT k.idStore, k.idProduct, st.rowKey AS store_rowKey, p.rowKey AS product_rowKey, CAST(s AS BIGINT) AS total_stock, CAST(u AS BIGINT) AS units_28d,
       CAST(s * 28 AS DOUBLE) / u AS days_of_cover,
       (SELECT MIN(n) FROM range(0, CAST(14 * u + greatest(-s, 0) + 1 AS BIGINT)) r(n) WHERE (s + n) * 28 >= 14 * u) AS units_needed
FROM stock k JOIN recent USING (idStore, idProduct) LEFT JOIN store_dim st ON st.id = k.idStore LEFT JOIN product_dim p ON p.id = k.idProduct
WHERE u > 0 AND s * 28 < 14 * u
