WITH counts AS (
    SELECT batch_id, rule, count(*) AS row_count, count(*) FILTER (fires) AS hits
    FROM (
        SELECT batch_id,
            unnest(['LATE_ARRIVAL', 'ZOMBIE_ORDER', 'OVERSELLING', 'PRICE_HIJACK', 'SWAPPED_SHOP']) AS rule,
            unnest([
                created_at < batch_time - INTERVAL 10 MINUTE, paid_amount IS NULL, stock_quantity < 0,
                paid_amount < total_price, shop_id = 999
            ]) AS fires
        FROM (SELECT DISTINCT * FROM orders_cleansed)
    )
    GROUP BY ALL
)
SELECT *, hits / row_count AS rate, sum(hits) OVER recent / sum(row_count) OVER recent AS baseline_rate,
    coalesce(hits >= 5 AND hits * sum(row_count) OVER recent > 2 * row_count * sum(hits) OVER recent, false) AS alert
FROM counts
WINDOW recent AS (PARTITION BY rule ORDER BY batch_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
