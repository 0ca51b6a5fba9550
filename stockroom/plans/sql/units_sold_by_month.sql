-- Units per store name, product name and calendar month of the sale date.
SELECT s.name AS store_name, p.name AS product_name, CAST(year(c.date) AS INTEGER) AS year,
       CAST(month(c.date) AS INTEGER) AS monthNo, any_value(strftime(c.date, '%B')) AS monthName,
       CAST(SUM(f.unitsSold) AS BIGINT) AS total_units_sold
FROM sales_fact f
JOIN store_dim s ON f.idStore = s.id
JOIN product_dim p ON f.idProduct = p.id
JOIN calendar_days c ON f.idCalender = c.datekey
GROUP BY 1, 2, 3, 4
