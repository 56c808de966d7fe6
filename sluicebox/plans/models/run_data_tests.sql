-- uses: curated_rows
WITH counts AS (
    SELECT count(DISTINCT order_id) FILTER (copies > 1) AS unique_order_id,
        count(*) - count(order_id) AS not_null_order_id,
        count(DISTINCT shop_id) FILTER (shop_id NOT BETWEEN 1 AND 50) AS accepted_shop_id,
        count(DISTINCT final_status_score) FILTER (final_status_score NOT BETWEEN 0 AND 3) AS accepted_status_score,
        count(*) FILTER (created_at < TIMESTAMP '2024-01-01 11:55:00') AS no_late_arrival,
        count(*) FILTER (stock_quantity < 0) AS no_overselling,
        count(*) FILTER (total_price > 1 AND paid_amount = 1) AS no_price_hijack
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM curated_rows)
)
SELECT *, failures = 0 AS passed FROM counts UNPIVOT (failures FOR check_name IN (COLUMNS(*)))
