-- uses: changes
WITH tallies AS (
    SELECT split_part(topic, '.', 3) AS table_name, topic, row_key,
        count(DISTINCT lsn) AS changes, count(*) - count(DISTINCT lsn) AS redeliveries
    FROM delivered_changes
    GROUP BY ALL
),
exported AS (
    SELECT 'orders' AS table_name, order_id AS row_key, * FROM shop_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, * RENAME (order_item_id AS row_key) FROM order_items
    UNION ALL BY NAME SELECT 'payments' AS table_name, * RENAME (payment_id AS row_key) FROM payments
    UNION ALL BY NAME SELECT 'products' AS table_name, product_id AS row_key, * FROM products
)
SELECT table_name, row_key AS row_id, lsn, tallies.changes, redeliveries,
    if(table_name <> 'products', order_id, NULL) AS order_id,
    if(table_name = 'orders', customer_id, NULL) AS customer_id,
    if(table_name = 'orders', shop_id, NULL) AS shop_id,
    if(table_name IN ('order_items', 'products'), product_id, NULL) AS product_id,
    if(table_name = 'products', category_id, NULL) AS category_id,
    if(table_name = 'products', name, NULL) AS name,
    if(table_name = 'deliveries', address, NULL) AS address,
    if(table_name IN ('orders', 'payments', 'deliveries'), status, NULL) AS status,
    if(table_name = 'payments', payment_method, NULL) AS payment_method,
    if(table_name = 'order_items', quantity, NULL) AS quantity,
    CASE table_name
        WHEN 'products' THEN price
        WHEN 'order_items' THEN if(json_exists(image, '$.price'), price, unit_price)
    END AS price,
    if(table_name = 'payments', amount, NULL) AS amount,
    if(table_name IN ('orders', 'payments'), created_at, NULL) AS created_at,
    if(table_name IN ('orders', 'deliveries'), updated_at, NULL) AS updated_at
FROM changes JOIN tallies USING (topic, row_key)
WHERE decides AND op <> 'd'
UNION ALL BY NAME
SELECT * RENAME (row_key AS row_id), 0 AS changes, 0 AS redeliveries
FROM exported ANTI JOIN tallies USING (table_name, row_key)
