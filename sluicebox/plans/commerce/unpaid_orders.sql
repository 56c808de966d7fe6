SELECT order_id, customer_id, shop_id, o.created_at, count(payment_id) AS attempts
FROM shop_orders o LEFT JOIN payments p USING (order_id)
WHERE o.created_at < TIMESTAMP '2024-01-01 09:50:00'
GROUP BY ALL
HAVING count(*) FILTER (p.status = 'SUCCESS') = 0
