SELECT order_id, count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS units,
    sum(quantity * price)::DECIMAL(18, 2) AS total_price, count(*) - count(quantity * price) AS incomplete_lines
FROM order_items
WHERE order_id IS NOT NULL
GROUP BY order_id
