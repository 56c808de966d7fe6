-- uses: changes
SELECT row_key AS order_item_id, order_id, product_id, quantity, coalesce(price, unit_price) AS price, lsn
FROM changes
WHERE topic = 'cdc.public.order_items' AND decides AND op <> 'd'
UNION ALL
SELECT order_item_id, order_id, product_id, quantity, price, NULL
FROM order_items
WHERE order_item_id NOT IN (SELECT row_key FROM changes WHERE topic = 'cdc.public.order_items')
