-- Per receipt text: turnover at current prices, items and distinct products.
SELECT f.receipt, CAST(SUM(f.unitsSold * p.price) AS DECIMAL(38,2)) AS basket_turnover,
       CAST(SUM(f.unitsSold) AS BIGINT) AS total_items, COUNT(DISTINCT f.idProduct) AS unique_products_in_basket
FROM sales_fact f JOIN product_dim p ON f.idProduct = p.id
GROUP BY f.receipt
