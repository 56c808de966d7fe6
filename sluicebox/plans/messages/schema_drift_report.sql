-- uses: images
WITH afters AS (
    SELECT topic, msg_timestamp, image, json_keys(image) AS fields,
        CASE topic
            WHEN 'cdc.public.orders' THEN ['order_id', 'customer_id', 'shop_id', 'status', 'created_at', 'updated_at']
            WHEN 'cdc.public.order_items' THEN ['order_item_id', 'order_id', 'product_id', 'quantity', 'price']
            WHEN 'cdc.public.products' THEN ['product_id', 'name', 'category_id', 'price']
            WHEN 'cdc.public.deliveries' THEN ['delivery_id', 'order_id', 'address', 'status', 'updated_at']
            ELSE ['payment_id', 'order_id', 'payment_method', 'amount', 'status', 'created_at']
        END AS declared_fields
    FROM images
    WHERE side = 'after'
),
names AS (SELECT DISTINCT topic, unnest(fields || declared_fields) AS field_name FROM afters)
SELECT topic, field_name, field_name IN declared_fields AS declared,
    count(*) FILTER (field_name IN fields) AS present,
    count(*) FILTER (field_name NOT IN fields) AS absent,
    count(*) FILTER (json_type(image, '/' || field_name) = 'NULL') AS json_nulls,
    min(msg_timestamp) FILTER (field_name IN fields) AS first_seen_at,
    max(msg_timestamp) FILTER (field_name IN fields) AS last_seen_at
FROM afters JOIN names USING (topic)
GROUP BY ALL
