-- uses: delivered_changes
SELECT split_part(topic, '.', 3) AS table_name, op, count(*) AS changes, count(DISTINCT row_key) AS distinct_keys,
    min(lsn) AS min_lsn, max(lsn) AS max_lsn,
    sum(list_sum(CASE split_part(topic, '.', 3)
        WHEN 'orders'
            THEN [customer_id IS NULL, shop_id IS NULL, status IS NULL, created_at IS NULL, updated_at IS NULL]
        WHEN 'order_items' THEN [order_id IS NULL, product_id IS NULL, quantity IS NULL, price IS NULL]
        WHEN 'products' THEN [name IS NULL, category_id IS NULL, price IS NULL]
        WHEN 'deliveries' THEN [order_id IS NULL, address IS NULL, status IS NULL, updated_at IS NULL]
        ELSE [order_id IS NULL, payment_method IS NULL, amount IS NULL, status IS NULL, created_at IS NULL]
    END))::BIGINT AS null_values
FROM delivered_changes
GROUP BY topic, op
