-- uses: images
SELECT e.msg_partition, e.msg_offset, e.kind, e.op, e.lsn, b.order_id AS before_order_id, b.status AS before_status,
    a.order_id, a.customer_id, a.shop_id, a.status, a.total_price, a.paid_amount, a.stock_quantity,
    a.created_at, a.updated_at
FROM envelopes e
LEFT JOIN (FROM images WHERE side = 'before') b USING (topic, msg_partition, msg_offset)
LEFT JOIN (FROM images WHERE side = 'after') a USING (topic, msg_partition, msg_offset)
WHERE topic = 'cdc.public.orders'
