-- uses: order_amounts
SELECT CASE grouping(order_date, category) WHEN 0 THEN 'detail' WHEN 1 THEN 'day' ELSE 'total' END AS level,
    order_date, category, count(DISTINCT order_id) AS orders, sum(worth)::DECIMAL(18, 2) AS total_value,
    sum(if(at_risk, worth, 0))::DECIMAL(18, 2) AS value_at_risk
FROM (
    SELECT order_id, created_at::DATE AS order_date, coalesce(categories.name, 'UNKNOWN') AS category,
        quantity * order_items.price AS worth, shop_id = 999 OR NOT is_paid AS at_risk
    FROM order_items JOIN order_amounts USING (order_id)
    LEFT JOIN products USING (product_id) LEFT JOIN categories USING (category_id)
    WHERE worth IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY ROLLUP (order_date, category)
HAVING count(*) > 0
