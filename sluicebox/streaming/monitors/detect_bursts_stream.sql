-- uses: order_images
SELECT date_trunc('second', created_at) AS second_start, count(DISTINCT order_id) AS orders
FROM order_images
WHERE op = 'c' AND created_at IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT order_id) >= 15
