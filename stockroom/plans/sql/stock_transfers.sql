-- Units that stores with more than 28 days of stock send to stores with less than 14.
WITH dated AS (SELECT f.idStore, f.idProduct, f.unitsSold, c.date FROM sales_fact f JOIN calendar_days c ON f.idCalender = c.datekey),
recent AS (SELECT idStore, idProduct, SUM(unitsSold) AS u FROM dated
           WHERE date > (SELECT MAX(date) FROM dated) - INTERVAL 28 DAY GROUP BY 1, 2),
stock AS (SELECT idStore, idProduct, SUM(inStock) AS s FROM inventory_fact GROUP BY 1, 2),
cover AS (SELECT k.idStore, k.idProduct, s, COALESCE(u, 0) AS u FROM stock k LEFT JOIN recent USING (idStore, idProduct)),
needs AS (SELECT idProduct, idStore, CAST(ceil(CAST(14 * u - 28 * s AS DOUBLE) / 28) AS BIGINT) AS n FROM cover WHERE u > 0 AND 28 * s < 14 * u),
gives AS (SELECT idProduct, idStore, CAST(s - greatest(u, 0) AS BIGINT) AS n FROM cover WHERE s > greatest(u, 0)),
needed AS (SELECT *, SUM(n) OVER (PARTITION BY idProduct ORDER BY n DESC, idStore ROWS UNBOUNDED PRECEDING) AS e FROM needs),
given AS (SELECT *, SUM(n) OVER (PARTITION BY idProduct ORDER BY n DESC, idStore ROWS UNBOUNDED PRECEDING) AS e FROM gives),
moved AS (SELECT g.idProduct, g.idStore AS from_store, t.idStore AS to_store, least(g.e, t.e) - greatest(g.e - g.n, t.e - t.n) AS units
          FROM given g JOIN needed t USING (idProduct))
SELECT m.idProduct, from_store, to_store, p.rowKey AS product_rowKey, f.rowKey AS from_store_rowKey, t.rowKey AS to_store_rowKey,
       CAST(units AS BIGINT) AS units
FROM moved m LEFT JOIN product_dim p ON p.id = m.idProduct LEFT JOIN store_dim f ON f.id = from_store LEFT JOIN store_dim t ON t.id = to_store
WHERE units > 0
