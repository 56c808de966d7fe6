SELECT order_id, customer_id, shop_id, created_at, shop_id = 999 AS is_sentinel
FROM shop_orders ANTI JOIN shops USING (shop_id)
WHERE shop_id IS NOT NULL
