-- uses: order_changes
SELECT order_id, count(*) AS versions, NOT bool_or(decides) AS deleted,
    max(score) > last(score ORDER BY lsn) AS status_overstated,
    max(customer_id) IS DISTINCT FROM last(customer_id ORDER BY lsn) AS customer_mixed,
    count(DISTINCT [shop_id]) > 1 AS split_by_shop
FROM order_changes
WHERE op <> 'd'
GROUP BY order_id
HAVING deleted OR status_overstated OR customer_mixed OR split_by_shop
