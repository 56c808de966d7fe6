-- uses: curated_rows
SELECT check_name, failing_value, count(*) AS row_count
FROM (
    SELECT 'unique_order_id' AS check_name, order_id AS failing_value FROM curated_rows
    QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1
    UNION ALL
    SELECT 'accepted_shop_id', shop_id FROM curated_rows WHERE shop_id NOT BETWEEN 1 AND 50
    UNION ALL
    SELECT 'accepted_status_score', final_status_score FROM curated_rows WHERE final_status_score NOT BETWEEN 0 AND 3
)
GROUP BY ALL
