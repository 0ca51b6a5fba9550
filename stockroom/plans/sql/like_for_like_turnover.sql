-- Each store's monthly turnover beside that of the same month a year earlier.
WITH monthly AS (
  SELECT f.idStore, CAST(year(c.date) AS INT) AS year, CAST(month(c.date) AS INT) AS monthNo, SUM(f.unitsSold * p.price) AS turnover
  FROM sales_fact f JOIN product_dim p ON f.idProduct = p.id JOIN calendar_days c ON f.idCalender = c.datekey
  WHERE c.date IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.idStore, a.year, a.monthNo, a.turnover, b.turnover AS previous_turnover, a.turnover - b.turnover AS change,
       CASE WHEN b.turnover > 0 THEN CAST(a.turnover AS DOUBLE) / CAST(b.turnover AS DOUBLE) END AS ratio
FROM monthly a JOIN monthly b ON a.idStore = b.idStore AND a.monthNo = b.monthNo AND a.year = b.year + 1
