-- Stock on hand per store name and product name.
SELECT s.name AS store_name, p.name AS product_name, CAST(SUM(i.inStock) AS BIGINT) AS total_stock
FROM inventory_fact i JOIN store_dim s ON i.idStore = s.id JOIN product_dim p ON i.idProduct = p.id
GROUP BY 1, 2
