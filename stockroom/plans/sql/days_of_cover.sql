-- Days current stock lasts at the last 28 days' sales rate.
WITH dated AS (SELECT f.idStore, f.idProduct, f.unitsSold, c.date FROM sales_fact f JOIN calendar_days c ON f.idCalender = c.datekey),
last AS (SELECT MAX(date) AS d FROM dated),
recent AS (SELECT idStore, idProduct, SUM(unitsSold) AS u FROM dated, last
           WHERE date BETWEEN last.d - INTERVAL 27 DAY AND last.d GROUP BY 1, 2),
stock AS (SELECT idStore, idProduct, CAST(SUM(inStock) AS BIGINT) AS total_stock FROM inventory_fact GROUP BY 1, 2)
SELECT s.idStore, s.idProduct, s.total_stock, CAST(COALESCE(r.u, 0) AS BIGINT) AS units_28d,
       CASE WHEN COALESCE(r.u, 0) > 0 THEN CAST(s.total_stock * 28 AS DOUBLE) / r.u END AS days_of_cover
FROM stock s LEFT JOIN recent r USING (idStore, idProduct)
