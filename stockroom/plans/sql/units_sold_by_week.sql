-- Units per store name, product name and ISO week label of the sale date.
SELECT s.name AS store_name, p.name AS product_name, strftime(c.date, '%G-%V') AS yearWeek,
       CAST(SUM(f.unitsSold) AS BIGINT) AS total_units_sold
FROM sales_fact f
JOIN store_dim s ON f.idStore = s.id
JOIN product_dim p ON f.idProduct = p.id
JOIN calendar_days c ON f.idCalender = c.datekey
GROUP BY 1, 2, 3
