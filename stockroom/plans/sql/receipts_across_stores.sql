-- Receipt numbers used by two or more stores.
SELECT receipt, COUNT(DISTINCT idStore) AS n_stores, COUNT(*) AS n_lines,
       MIN(idCalender) AS first_datekey, MAX(idCalender) AS last_datekey
FROM sales_fact GROUP BY receipt HAVING COUNT(DISTINCT idStore) >= 2
