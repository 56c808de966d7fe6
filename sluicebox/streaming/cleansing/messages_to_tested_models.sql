-- uses: consolidated_orders
WITH clean AS (FROM consolidated_orders WHERE NOT is_swapped AND created_at >= TIMESTAMP '2024-01-01 11:00:00'),
recent AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS copies
    FROM clean
    WHERE shop_id <> 999 AND created_at BETWEEN TIMESTAMP '2024-01-01 11:03:00' AND TIMESTAMP '2024-01-01 12:03:00'
),
counts AS (
    SELECT (SELECT count(*) FROM clean) AS silver,
        (SELECT count(*) FROM consolidated_orders) - (SELECT count(*) FROM clean) AS quarantine,
        count(*) AS curated,
        (SELECT count(*) FROM clean WHERE created_at < TIMESTAMP '2024-01-01 11:03:00') AS rejected,
        count(DISTINCT order_id) FILTER (copies > 1) AS unique_order_id,
        count(*) - count(order_id) AS not_null_order_id,
        count(DISTINCT shop_id) FILTER (shop_id NOT BETWEEN 1 AND 50) AS accepted_shop_id,
        count(DISTINCT final_status_score) FILTER (final_status_score NOT BETWEEN 0 AND 3) AS accepted_status_score,
        count(*) FILTER (created_at < TIMESTAMP '2024-01-01 11:58:00') AS no_late_arrival,
        count(*) FILTER (stock_quantity < 0) AS no_overselling,
        count(*) FILTER (total_price > 1 AND paid_amount = 1) AS no_price_hijack
    FROM recent
)
FROM counts UNPIVOT (n FOR name IN (COLUMNS(*)))
