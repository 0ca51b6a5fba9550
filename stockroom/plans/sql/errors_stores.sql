-- Store error rows of every staged batch, on the values as landed.
WITH s AS (SELECT DISTINCT ON (id) * FROM store_stg)
SELECT 'dimStores_stg' AS refTable, 'name' AS refColumn, id AS refId, rowBatchId AS refRowBatchId, 'Invalid data: name is NULL' AS error FROM s WHERE name IS NULL
UNION ALL SELECT 'dimStores_stg', 'city', id, rowBatchId, 'Invalid data: city is NULL' FROM s WHERE city IS NULL
UNION ALL SELECT 'dimStores_stg', 'location', id, rowBatchId, 'Invalid data: location is NULL' FROM s WHERE location IS NULL
UNION ALL SELECT 'dimStores_stg', 'name', id, rowBatchId, 'Invalid data: name is too long' FROM s WHERE length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50
UNION ALL SELECT 'dimStores_stg', 'city', id, rowBatchId, 'Invalid data: city is too long' FROM s WHERE length(city) + length(regexp_replace(city, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50
UNION ALL SELECT 'dimStores_stg', 'location', id, rowBatchId, 'Invalid data: location is too long' FROM s WHERE length(location) + length(regexp_replace(location, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 50
