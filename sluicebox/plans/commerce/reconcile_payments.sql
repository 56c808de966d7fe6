SELECT order_id, total_price, paid_amount, (paid_amount - total_price)::DECIMAL(18, 2) AS difference,
    if(difference < 0, 'UNDERPAID', 'OVERPAID') AS verdict, paid_amount = 1 AND total_price > 1 AS forced_to_one
FROM (SELECT order_id, sum(quantity * price)::DECIMAL(18, 2) AS total_price FROM order_items GROUP BY ALL)
JOIN (SELECT order_id, sum(amount)::DECIMAL(18, 2) AS paid_amount FROM payments WHERE status = 'SUCCESS' GROUP BY ALL)
    USING (order_id)
WHERE difference <> 0
