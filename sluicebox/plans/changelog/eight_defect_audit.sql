-- uses: order_changes, live_items
WITH audited AS (
    SELECT *, date_trunc('second', created_at) AS second_start
    FROM order_changes
    JOIN (SELECT order_id, min(msg_timestamp) AS announced_at FROM order_changes WHERE op = 'c' GROUP BY ALL)
        USING (order_id)
    WHERE decides AND op <> 'd'
),
seconds AS (SELECT second_start, count(*) AS placed FROM audited WHERE created_at IS NOT NULL GROUP BY ALL),
bursts AS (FROM seconds QUALIFY placed >= 15 AND placed * count(*) OVER () >= 5 * sum(placed) OVER ()),
set_back AS (
    SELECT order_id FROM order_changes
    WHERE op <> 'd'
    QUALIFY status = 'SHIPPED' AND bool_or(status = 'DELIVERED') OVER (PARTITION BY order_id ORDER BY lsn)
),
paid AS (
    SELECT order_id, sum(amount) AS received FROM changes
    WHERE topic = 'cdc.public.payments' AND decides AND op <> 'd' AND status = 'SUCCESS'
    GROUP BY ALL
),
baskets AS (
    SELECT order_id, sum(quantity * price) AS worth, bool_or(sold > stock_quantity) AS oversold
    FROM (SELECT *, coalesce(sum(quantity) OVER (PARTITION BY product_id), 0) AS sold FROM live_items)
    LEFT JOIN inventory USING (product_id)
    GROUP BY ALL
)
SELECT a.order_id,
    coalesce(created_at < announced_at - INTERVAL 5 MINUTE, false) AS late_arrival,
    coalesce(customer_id IS NOT NULL AND lag(created_at) OVER placed >= created_at - INTERVAL 1 SECOND, false)
        AS duplicate,
    a.order_id IN (FROM set_back) AS out_of_order,
    coalesce(second_start IN (SELECT second_start FROM bursts), false) AS burst,
    paid.order_id IS NULL AS zombie_order,
    coalesce(oversold, false) AS overselling,
    coalesce(received < worth, false) AS price_hijack,
    coalesce(shop_id = 999, false) AS swapped_shop
FROM audited a LEFT JOIN paid ON a.order_id = paid.order_id LEFT JOIN baskets ON a.order_id = baskets.order_id
WINDOW placed AS (PARTITION BY customer_id ORDER BY created_at, a.order_id)
