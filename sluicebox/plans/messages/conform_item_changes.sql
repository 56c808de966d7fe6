-- uses: changes
SELECT row_key AS order_item_id, lsn, op, order_id, product_id, quantity,
    if(renamed, unit_price, price) AS price, renamed
FROM (SELECT *, json_exists(image, 'unit_price') AND NOT json_exists(image, 'price') AS renamed FROM changes)
WHERE topic = 'cdc.public.order_items'
