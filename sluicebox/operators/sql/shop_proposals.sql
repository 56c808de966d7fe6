WITH valid AS (FROM shop_orders SEMI JOIN shops USING (shop_id) WHERE shop_id <> 999),
training AS (FROM valid WHERE created_at < DATE '2024-01-01'),
habits AS (
    SELECT customer_id, shop_id AS usual_shop, count(*) AS support,
        sum(count(*)) OVER (PARTITION BY customer_id) AS past_orders
    FROM training
    GROUP BY customer_id, shop_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY support DESC, shop_id) = 1
)
SELECT order_id, role, shop_id, support, past_orders,
    coalesce(usual_shop, (SELECT shop_id FROM training GROUP BY shop_id ORDER BY count(*) DESC, shop_id LIMIT 1))
        AS predicted_shop_id
FROM (
    SELECT *, 'holdout' AS role FROM valid WHERE created_at >= DATE '2024-01-01'
    UNION ALL
    SELECT *, 'repair' FROM shop_orders WHERE shop_id = 999
)
LEFT JOIN habits USING (customer_id)
