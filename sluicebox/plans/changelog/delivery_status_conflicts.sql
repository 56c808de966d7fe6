-- uses: live_orders
SELECT d.row_key AS delivery_id, d.order_id, d.status AS delivery_status, o.status AS order_status,
    CASE
        WHEN o.order_id IS NULL THEN 'NO_ORDER'
        WHEN d.status = 'DELIVERED' AND o.status IS DISTINCT FROM 'DELIVERED' THEN 'ORDER_BEHIND'
        WHEN o.status = 'DELIVERED' AND d.status IS DISTINCT FROM 'DELIVERED' THEN 'DELIVERY_BEHIND'
    END AS conflict
FROM changes d LEFT JOIN live_orders o ON d.order_id = o.order_id
WHERE d.topic = 'cdc.public.deliveries' AND d.decides AND d.op <> 'd' AND conflict IS NOT NULL
