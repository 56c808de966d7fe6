-- uses: images
SELECT *,
    coalesce(list_position(['PENDING', 'SHIPPED', 'DELIVERED'], status), 0) AS score,
    time_bucket(INTERVAL 10 MINUTE, created_at) AS window_start
FROM images
WHERE topic = 'cdc.public.orders' AND side = 'after'
