WITH states AS (
    SELECT clock, order_id, shop_id, window_start, max(batch_id) AS last_batch, max(final_status_score) AS score
    FROM (
        SELECT *, unnest([TIMESTAMP '2024-01-01 11:30:00', TIMESTAMP '2024-01-01 12:00:00']) AS clock
        FROM orders_cleansed
    )
    WHERE batch_time <= clock AND shop_id <> 999 AND created_at BETWEEN clock - INTERVAL 1 HOUR AND clock
    GROUP BY ALL
)
SELECT order_id, shop_id, window_start, last(last_batch ORDER BY clock) AS batch_id,
    last(score ORDER BY clock) AS final_status_score,
    CASE
        WHEN min(clock) = TIMESTAMP '2024-01-01 12:00:00' THEN 'INSERTED'
        WHEN count(*) = 1 THEN 'EXPIRED'
        WHEN count(DISTINCT [last_batch, score]) = 2 THEN 'UPDATED'
        ELSE 'UNCHANGED'
    END AS action
FROM states
GROUP BY order_id, shop_id, window_start
