-- Sales facts with store, product and calendar attributes.
SELECT f.id, f.rowKey, f.receipt, f.unitsSold, s.name AS store_name, s.city, p.name AS product_name, p.category,
       p.price, p.cost, c.date, c.year, c.monthNo, c.week,
       CAST(f.unitsSold * p.price AS DECIMAL(38,2)) AS line_turnover,
       CAST(f.unitsSold * p.cost AS DECIMAL(38,2)) AS line_costs
FROM sales_fact f
JOIN store_dim s ON f.idStore = s.id
JOIN product_dim p ON f.idProduct = p.id
JOIN calendar_days c ON f.idCalender = c.datekey
