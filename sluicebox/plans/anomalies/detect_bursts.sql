SELECT *, orders / avg(orders) OVER () AS times_baseline
FROM (
    SELECT date_trunc('second', created_at) AS second_start, count(*) AS orders,
        count(DISTINCT customer_id) AS customers
    FROM shop_orders
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
QUALIFY orders >= 15 AND orders * count(*) OVER () >= 5 * sum(orders) OVER ()
