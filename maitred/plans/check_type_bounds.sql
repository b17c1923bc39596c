-- Text values longer, in characters, than their declared length.
SELECT 'person' AS table_name, 'person_id' AS column_name, CAST(person_id AS VARCHAR) AS row_key, CAST(length(person_id) AS BIGINT) AS length
FROM person WHERE length(person_id) > 11
UNION ALL
SELECT 'person' AS table_name, 'name' AS column_name, CAST(person_id AS VARCHAR) AS row_key, CAST(length(name) AS BIGINT) AS length
FROM person WHERE length(name) > 20
UNION ALL
SELECT 'person' AS table_name, 'tel' AS column_name, CAST(person_id AS VARCHAR) AS row_key, CAST(length(tel) AS BIGINT) AS length
FROM person WHERE length(tel) > 15
UNION ALL
SELECT 'person' AS table_name, 'email' AS column_name, CAST(person_id AS VARCHAR) AS row_key, CAST(length(email) AS BIGINT) AS length
FROM person WHERE length(email) > 50
UNION ALL
SELECT 'guest' AS table_name, 'loyalty_tier' AS column_name, CAST(person_id AS VARCHAR) AS row_key, CAST(length(loyalty_tier) AS BIGINT) AS length
FROM guest WHERE length(loyalty_tier) > 20
UNION ALL
SELECT 'staff' AS table_name, 'position' AS column_name, CAST(person_id AS VARCHAR) AS row_key, CAST(length(position) AS BIGINT) AS length
FROM staff WHERE length(position) > 20
UNION ALL
SELECT 'lounge' AS table_name, 'services' AS column_name, CAST(lounge_id AS VARCHAR) AS row_key, CAST(length(services) AS BIGINT) AS length
FROM lounge WHERE length(services) > 50
UNION ALL
SELECT 'product' AS table_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS row_key, CAST(length(product_id) AS BIGINT) AS length
FROM product WHERE length(product_id) > 9
UNION ALL
SELECT 'product' AS table_name, 'name' AS column_name, CAST(product_id AS VARCHAR) AS row_key, CAST(length(name) AS BIGINT) AS length
FROM product WHERE length(name) > 20
UNION ALL
SELECT 'order_item' AS table_name, 'product_id' AS column_name, CAST(seq AS VARCHAR) AS row_key, CAST(length(product_id) AS BIGINT) AS length
FROM (SELECT DISTINCT ON (seq) * FROM order_item) WHERE length(product_id) > 50
