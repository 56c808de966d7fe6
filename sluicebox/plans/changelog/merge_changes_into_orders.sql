-- uses: live_orders
SELECT *,
    CASE
        WHEN lsn IS NULL THEN 'UNTOUCHED'
        WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'UPDATED'
        ELSE 'INSERTED'
    END AS action
FROM live_orders
