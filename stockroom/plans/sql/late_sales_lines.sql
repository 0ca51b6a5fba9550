-- Staged lines dated before their batch's week, by weeks late.
WITH s AS (SELECT DISTINCT ON (id) id, rowBatchId, idCalender FROM sales_stg),
d AS (SELECT rowBatchId, date_diff('day', idCalender, DATE '2023-01-02' + INTERVAL (7 * (rowBatchId - 1)) DAY) AS early
      FROM s WHERE idCalender IS NOT NULL)
SELECT rowBatchId, CAST(floor((early - 1) / 7) + 1 AS INTEGER) AS weeks_late, COUNT(*) AS n_lines
FROM d WHERE early > 0 GROUP BY 1, 2
