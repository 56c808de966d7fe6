-- uses: changes
WITH known AS (
    SELECT order_id, min(known_at) AS known_at
    FROM (
        SELECT order_id, '-infinity'::TIMESTAMP AS known_at FROM shop_orders
        UNION ALL
        SELECT row_key, msg_timestamp FROM changes WHERE topic = 'cdc.public.orders' AND op <> 'd'
    )
    GROUP BY ALL
)
SELECT split_part(topic, '.', 3) AS table_name, row_key AS row_id, lsn, order_id, msg_timestamp AS arrived_at,
    CASE
        WHEN order_id IS NULL OR known_at <= arrived_at THEN 'PASSED'
        WHEN known_at <= arrived_at + INTERVAL 10 MINUTE THEN 'RELEASED'
        ELSE 'ORPHAN'
    END AS outcome,
    CASE outcome WHEN 'PASSED' THEN arrived_at WHEN 'RELEASED' THEN known_at END AS released_at
FROM changes LEFT JOIN known USING (order_id)
WHERE table_name IN ('order_items', 'payments', 'deliveries') AND op <> 'd'
