-- Products on at least one percent of sales lines (exact counts satisfy the bounds).
SELECT idProduct, COUNT(*) AS approx_lines FROM sales_fact GROUP BY idProduct
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM sales_fact)
