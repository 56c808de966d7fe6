-- uses: changes
SELECT line.row_key AS order_item_id, line.lsn, line.order_id, line.product_id,
    coalesce(line.price, line.unit_price) AS charged_price,
    CASE WHEN listing.op IS NULL THEN products.price WHEN listing.op <> 'd' THEN listing.price END AS list_price,
    (charged_price - list_price)::DECIMAL(18, 2) AS difference
FROM (FROM changes WHERE topic = 'cdc.public.order_items' AND op = 'c') line
ASOF LEFT JOIN (FROM changes WHERE topic = 'cdc.public.products') listing
    ON line.product_id = listing.product_id AND line.lsn > listing.lsn
LEFT JOIN products ON products.product_id = line.product_id
WHERE difference <> 0
