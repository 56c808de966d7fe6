-- uses: order_changes
WITH moments AS (
    SELECT generate_series(TIMESTAMP '2024-01-01 10:00:00', TIMESTAMP '2024-01-01 12:00:00', INTERVAL 10 MINUTE)
),
history AS (
    SELECT order_id, lsn, op, score, commit_ms FROM order_changes
    UNION ALL
    SELECT order_id, NULL, 'r', coalesce(list_position(['PENDING', 'SHIPPED', 'DELIVERED'], status), 0), 0
    FROM shop_orders
),
states AS (
    SELECT as_of, op, score AS status_score
    FROM (SELECT *, unnest((FROM moments)) AS as_of FROM history)
    WHERE commit_ms <= epoch_ms(as_of)
    QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY lsn DESC NULLS LAST) = 1
)
SELECT as_of, status_score, count(*) FILTER (op <> 'd') AS orders
FROM (SELECT as_of, unnest([0, 1, 2, 3]) AS status_score FROM (SELECT unnest((FROM moments)) AS as_of))
LEFT JOIN states USING (as_of, status_score)
GROUP BY ALL
