-- uses: order_changes
SELECT * FROM (
    SELECT a.order_id, a.lsn,
        unnest(['customer_id', 'shop_id', 'status', 'created_at', 'updated_at']) AS column_name,
        unnest([
            b.customer_id::VARCHAR, b.shop_id::VARCHAR, b.status,
            epoch_us(b.created_at)::VARCHAR, epoch_us(b.updated_at)::VARCHAR
        ]) AS old_value,
        unnest([
            a.customer_id::VARCHAR, a.shop_id::VARCHAR, a.status,
            epoch_us(a.created_at)::VARCHAR, epoch_us(a.updated_at)::VARCHAR
        ]) AS new_value
    FROM order_changes a JOIN images b USING (topic, msg_partition, msg_offset)
    WHERE a.op = 'u' AND b.side = 'before'
)
WHERE old_value IS DISTINCT FROM new_value
