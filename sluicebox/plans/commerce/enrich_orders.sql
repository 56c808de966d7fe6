-- uses: order_amounts, running_stock
SELECT order_id, customer_id, shop_id, o.created_at, total_price, paid_amount, min(stock_left) AS stock_quantity
FROM order_amounts o LEFT JOIN running_stock USING (order_id)
GROUP BY ALL
