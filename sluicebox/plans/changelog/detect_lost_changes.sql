-- uses: order_changes
SELECT c.order_id, c.lsn, c.op, lag(c.lsn) OVER history AS previous_lsn,
    CASE
        WHEN c.op IN ('u', 'd') AND lag(c.op) OVER history = 'd' THEN 'MISSING_INSERT'
        WHEN c.op = 'c' AND lag(c.op) OVER history <> 'd' THEN 'MISSING_DELETE'
        WHEN c.op IN ('u', 'd') AND (b.customer_id, b.shop_id, b.status, b.created_at, b.updated_at)
            IS DISTINCT FROM lag((c.customer_id, c.shop_id, c.status, c.created_at, c.updated_at)) OVER history
            THEN 'IMAGE_MISMATCH'
    END AS problem
FROM order_changes c LEFT JOIN (FROM images WHERE side = 'before') b USING (topic, msg_partition, msg_offset)
WINDOW history AS (PARTITION BY c.order_id ORDER BY c.lsn)
QUALIFY previous_lsn IS NOT NULL AND problem IS NOT NULL
