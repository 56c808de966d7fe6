-- uses: order_images
WITH flagged AS (
    SELECT time_bucket(INTERVAL 2 MINUTE, e.msg_timestamp) - to_minutes(unnest([0, 2, 4, 6, 8])) AS window_start,
        kind = 'corrupt' AS is_corrupt, shop_id = 999 AS is_swapped,
        e.op = 'c' AND created_at < e.msg_timestamp - INTERVAL 5 MINUTE AS is_late
    FROM envelopes e LEFT JOIN order_images USING (topic, msg_partition, msg_offset)
    WHERE topic = 'cdc.public.orders' AND kind <> 'tombstone'
)
SELECT window_start, count(*) AS messages, count(*) FILTER (is_corrupt) AS corrupt,
    count(*) FILTER (is_swapped) AS swapped, count(*) FILTER (is_late) AS late,
    count(*) FILTER (is_corrupt OR is_swapped OR is_late) / count(*) AS defect_rate
FROM flagged
GROUP BY window_start
