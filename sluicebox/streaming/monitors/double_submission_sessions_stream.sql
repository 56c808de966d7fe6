-- uses: order_images
WITH submitted AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER placed + INTERVAL 1 SECOND, true) AS opens
    FROM (SELECT DISTINCT order_id, customer_id, created_at FROM order_images WHERE op = 'c')
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW placed AS (PARTITION BY customer_id ORDER BY created_at)
)
SELECT customer_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS submissions,
    min(order_id) AS min_order_id
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY created_at) AS number FROM submitted)
GROUP BY customer_id, number
HAVING count(*) > 1
