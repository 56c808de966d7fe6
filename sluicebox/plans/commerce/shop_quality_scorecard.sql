-- uses: order_amounts
SELECT *, (rank() OVER (ORDER BY defect_rate DESC))::INTEGER AS defect_rank
FROM (
    SELECT shop_id, name, count(order_id) AS orders, count(*) FILTER (NOT is_paid) AS unpaid_orders,
        count(*) FILTER (is_paid AND owed > 0) AS underpaid_orders,
        sum(greatest(owed, 0))::DECIMAL(18, 2) AS outstanding,
        if(orders = 0, 0, (unpaid_orders + underpaid_orders) / orders) AS defect_rate
    FROM shops
    LEFT JOIN (SELECT *, coalesce(total_price, 0) - coalesce(paid_amount, 0) AS owed FROM order_amounts) USING (shop_id)
    GROUP BY shop_id, name
)
