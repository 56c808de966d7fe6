SELECT *, row_number() OVER queue AS place, (opening_stock - sum(units) OVER queue)::BIGINT AS stock_left
FROM (
    SELECT product_id, order_id, created_at, stock_quantity AS opening_stock,
        coalesce(sum(quantity), 0)::BIGINT AS units
    FROM order_items JOIN shop_orders USING (order_id) JOIN inventory USING (product_id)
    WHERE stock_quantity IS NOT NULL
    GROUP BY ALL
)
WINDOW queue AS (PARTITION BY product_id ORDER BY created_at NULLS LAST, order_id)
