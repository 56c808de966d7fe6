-- uses: running_stock
SELECT product_id, order_id, created_at, units, stock_left, stock_left < 0 AS oversold,
    oversold AND lag(stock_left, 1, opening_stock) OVER (PARTITION BY product_id ORDER BY place) >= 0 AS crossed_zero
FROM running_stock
