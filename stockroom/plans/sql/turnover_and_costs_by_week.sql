-- Turnover and costs at current prices per store name, product name and ISO week.
SELECT s.name AS store_name, p.name AS product_name, strftime(c.date, '%G-%V') AS yearWeek,
       CAST(SUM(f.unitsSold * p.price) AS DECIMAL(38,2)) AS turnover,
       CAST(SUM(f.unitsSold * p.cost) AS DECIMAL(38,2)) AS costs
FROM sales_fact f
JOIN store_dim s ON f.idStore = s.id
JOIN product_dim p ON f.idProduct = p.id
JOIN calendar_days c ON f.idCalender = c.datekey
GROUP BY 1, 2, 3
