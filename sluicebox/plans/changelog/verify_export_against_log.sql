-- uses: order_changes
WITH logged AS (
    SELECT * FROM order_changes
    WHERE commit_ms < epoch_ms(TIMESTAMP '2024-01-01 10:00:00')
    QUALIFY lsn = max(lsn) OVER (PARTITION BY order_id)
),
compared AS (
    SELECT l.order_id, l.lsn, l.op = 'd' AS deleted, e.order_id IS NOT NULL AS exported,
        concat_ws(',',
            if(l.customer_id IS DISTINCT FROM e.customer_id, 'customer_id', NULL),
            if(l.shop_id IS DISTINCT FROM e.shop_id, 'shop_id', NULL),
            if(l.status IS DISTINCT FROM e.status, 'status', NULL),
            if(l.created_at IS DISTINCT FROM e.created_at, 'created_at', NULL),
            if(l.updated_at IS DISTINCT FROM e.updated_at, 'updated_at', NULL)
        ) AS differing
    FROM logged l LEFT JOIN shop_orders e ON l.order_id = e.order_id
)
SELECT order_id, lsn,
    CASE WHEN deleted THEN 'DELETED_IN_LOG' WHEN exported THEN 'VALUES_DIFFER' ELSE 'NOT_IN_EXPORT' END AS problem,
    if(problem = 'VALUES_DIFFER', differing, NULL) AS differing_columns
FROM compared
WHERE deleted = exported OR (exported AND differing <> '')
