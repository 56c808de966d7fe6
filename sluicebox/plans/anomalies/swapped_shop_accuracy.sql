-- uses: shop_proposals
SELECT coalesce(10 * floor(10 * support / (past_orders + 1)), 0)::BIGINT AS loyalty_percent,
    count(*) FILTER (role = 'repair') AS repair_orders, count(*) FILTER (role = 'holdout') AS holdout_orders,
    count(*) FILTER (shop_id = predicted_shop_id) AS correct, correct / nullif(holdout_orders, 0) AS accuracy
FROM shop_proposals
GROUP BY loyalty_percent
