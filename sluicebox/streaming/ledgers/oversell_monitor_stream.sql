-- uses: live_items
SELECT product_id, (stock_quantity - coalesce(exported, 0))::BIGINT AS export_balance,
    (stock_quantity - coalesce(live, 0))::BIGINT AS balance, export_balance >= 0 AS newly_oversold
FROM inventory
LEFT JOIN (SELECT product_id, sum(quantity) AS exported FROM order_items GROUP BY ALL) USING (product_id)
LEFT JOIN (SELECT product_id, sum(quantity) AS live FROM live_items GROUP BY ALL) USING (product_id)
WHERE balance < 0
