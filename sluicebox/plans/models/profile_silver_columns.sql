SELECT batch_id, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, count(*) FILTER (value < 0) AS negative_count,
    min(value)::DECIMAL(21, 2) AS min_value, max(value)::DECIMAL(21, 2) AS max_value
FROM orders_cleansed UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (order_id, cust_id, shop_id, total_price, paid_amount, stock_quantity, final_status_score)
)
GROUP BY ALL
