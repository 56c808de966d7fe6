-- uses: order_changes
WITH turning_points AS (
    SELECT * FROM order_changes
    WINDOW history AS (PARTITION BY order_id ORDER BY lsn)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER history = 'd'
        OR lag(customer_id) OVER history IS DISTINCT FROM customer_id
        OR lag(shop_id) OVER history IS DISTINCT FROM shop_id
        OR lag(status) OVER history IS DISTINCT FROM status
)
SELECT order_id, (count(*) FILTER (op <> 'd') OVER history)::INTEGER AS version_no, customer_id, shop_id, status,
    lsn AS from_lsn, lead(lsn) OVER history AS to_lsn, make_timestamp_ms(commit_ms) AS valid_from,
    make_timestamp_ms(lead(commit_ms) OVER history) AS valid_to, to_lsn IS NULL AS is_current
FROM turning_points
WINDOW history AS (PARTITION BY order_id ORDER BY lsn)
QUALIFY op <> 'd'
