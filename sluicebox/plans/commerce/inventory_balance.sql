SELECT product_id, stock_quantity AS opening_stock, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    opening_stock - units_sold AS balance, coalesce(balance < 0, false) AS oversold
FROM inventory LEFT JOIN order_items USING (product_id)
GROUP BY product_id, stock_quantity
