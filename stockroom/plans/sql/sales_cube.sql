-- Sums of the sales at every level of period, place and goods.
SELECT CASE WHEN GROUPING(c.monthNo) = 0 THEN 'month' WHEN GROUPING(c.year) = 0 THEN 'year' ELSE 'all' END AS period,
       CASE WHEN GROUPING(f.idStore) = 0 THEN 'store' WHEN GROUPING(s.city) = 0 THEN 'city' ELSE 'all' END AS place,
       CASE WHEN GROUPING(p.category) = 0 THEN 'category' ELSE 'all' END AS goods,
       c.year, c.monthNo, s.city, f.idStore, p.category,
       CAST(SUM(f.unitsSold) AS BIGINT) AS total_units,
       CAST(SUM(f.unitsSold * p.price) AS DECIMAL(38, 2)) AS turnover, CAST(SUM(f.unitsSold * p.cost) AS DECIMAL(38, 2)) AS costs
FROM sales_fact f JOIN store_dim s ON s.id = f.idStore JOIN product_dim p ON p.id = f.idProduct
     JOIN calendar_days c ON c.datekey = f.idCalender
GROUP BY GROUPING SETS ((), (c.year), (c.year, c.monthNo)), GROUPING SETS ((), (s.city), (s.city, f.idStore)),
         GROUPING SETS ((), (p.category))
HAVING COUNT(*) > 0
