-- uses: order_images
WITH delays AS (SELECT unnest([0, 5, 10, 30, 60, 120]) AS delay_minutes),
arrivals AS (
    SELECT order_id, window_start + INTERVAL 10 MINUTE AS window_end,
        max(created_at) OVER (
            ORDER BY msg_timestamp, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached
    FROM order_images
    WHERE created_at IS NOT NULL
),
losses AS (
    SELECT delay_minutes, order_id, count(*) AS sent,
        count(*) FILTER (window_end <= reached - to_minutes(delay_minutes)) AS lost
    FROM (SELECT *, unnest([0, 5, 10, 30, 60, 120]) AS delay_minutes FROM arrivals)
    GROUP BY ALL
)
SELECT delay_minutes, coalesce(sum(sent), 0)::BIGINT AS messages, coalesce(sum(lost), 0)::BIGINT AS lost_messages,
    count(order_id) FILTER (lost > 0) AS affected_orders, count(order_id) FILTER (lost = sent) AS vanished_orders
FROM delays LEFT JOIN losses USING (delay_minutes)
GROUP BY delay_minutes
