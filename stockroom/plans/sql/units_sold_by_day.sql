-- Units per store name, product name and day; facts without a store, product or calendar match drop out.
SELECT s.name AS store_name, p.name AS product_name, MIN(c.year) AS year, MIN(c.monthName) AS month,
       MIN(c.week) AS week, c.date AS day, CAST(SUM(f.unitsSold) AS BIGINT) AS total_units_sold
FROM sales_fact f
JOIN store_dim s ON f.idStore = s.id
JOIN product_dim p ON f.idProduct = p.id
JOIN calendar_days c ON f.idCalender = c.datekey
GROUP BY s.name, p.name, c.date
