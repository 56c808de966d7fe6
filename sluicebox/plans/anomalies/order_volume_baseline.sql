WITH hourly AS (
    SELECT shop_id, date_trunc('hour', created_at) AS hour_start, count(*) AS placed
    FROM shop_orders SEMI JOIN shops USING (shop_id)
    GROUP BY ALL
),
training AS (FROM hourly WHERE hour_start < DATE '2024-01-01'),
observed AS (
    SELECT slot.shop_id, slot.hour_start, coalesce(any_value(hourly.placed), 0) AS orders,
        (SELECT DATE '2024-01-01' - min(hour_start)::DATE FROM training) AS days,
        coalesce(sum(training.placed), 0) AS total, coalesce(sum(training.placed * training.placed), 0) AS squares
    FROM (SELECT shop_id, TIMESTAMP '2024-01-01' + to_hours(unnest(range(10))) AS hour_start FROM shops) slot
    LEFT JOIN hourly USING (shop_id, hour_start)
    LEFT JOIN training ON training.shop_id = slot.shop_id AND hour(training.hour_start) = hour(slot.hour_start)
    GROUP BY slot.shop_id, slot.hour_start
)
SELECT shop_id, hour_start, orders, total / days AS expected, sqrt(variation) / days AS spread,
    CASE
        WHEN excess * excess > 9 * greatest(variation, days * days) THEN if(excess > 0, 'HIGH', 'LOW')
        ELSE 'NORMAL'
    END AS verdict
FROM (SELECT *, orders * days - total AS excess, days * squares - total * total AS variation FROM observed)
