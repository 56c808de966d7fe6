-- uses: order_images
-- Spark drops by the watermark of the previous batch, which the batches before that one have set.
WITH slots AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, m.msg_timestamp) AS slot, max(created_at) AS newest
    FROM cdc_messages m LEFT JOIN order_images USING (topic, msg_partition, msg_offset)
    WHERE topic = 'cdc.public.orders'
    GROUP BY ALL
),
marks AS (
    SELECT slot,
        max(newest) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 10 MINUTE AS mark
    FROM slots
)
SELECT order_id, shop_id, window_start, count(*) AS message_count, max(score) AS final_status_score
FROM order_images JOIN marks ON slot = time_bucket(INTERVAL 15 MINUTE, msg_timestamp)
WHERE created_at IS NOT NULL AND (mark IS NULL OR window_start + INTERVAL 10 MINUTE > mark)
GROUP BY ALL
