-- Stock per store name and product name, products matched by business key read as an integer.
SELECT s.name AS store_name, p.name AS product_name, CAST(SUM(i.inStock) AS BIGINT) AS total_stock
FROM inventory_fact i JOIN store_dim s ON i.idStore = s.id
JOIN product_dim p ON i.idProduct = CASE WHEN regexp_matches(trim(p.rowKey), '^[+-]?[0-9]+$')
                                         THEN TRY_CAST(trim(p.rowKey) AS BIGINT) END
GROUP BY 1, 2
