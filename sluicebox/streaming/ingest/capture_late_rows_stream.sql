-- uses: order_images
SELECT msg_partition, msg_offset, order_id, shop_id, status, created_at,
    (epoch_us(msg_timestamp) - epoch_us(created_at)) // 1000000 AS delay_seconds, 'LATE_ARRIVAL' AS rejection_reason
FROM order_images
WHERE created_at < msg_timestamp - INTERVAL 1 HOUR
