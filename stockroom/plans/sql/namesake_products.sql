-- Names held by two or more products.
SELECT name, COUNT(*) AS n_products, MIN(price) AS min_price, MAX(price) AS max_price
FROM product_dim WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) >= 2
