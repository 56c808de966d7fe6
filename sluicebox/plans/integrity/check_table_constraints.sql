SELECT *, count(*) AS row_count
FROM (
    SELECT 'orders_cleansed', 'order_id', 'PRIMARY_KEY', order_id FROM orders_cleansed
    QUALIFY count(order_id) OVER (PARTITION BY order_id) <> 1
    UNION ALL SELECT 'customers', 'email', 'UNIQUE', customer_id FROM customers
    QUALIFY count(email) OVER (PARTITION BY email) > 1
    UNION ALL SELECT 'categories', 'name', 'NOT_NULL', category_id FROM categories WHERE name IS NULL
    UNION ALL SELECT 'customers', 'email', 'NOT_NULL', customer_id FROM customers WHERE email IS NULL
    UNION ALL SELECT 'products', 'name', 'NOT_NULL', product_id FROM products WHERE name IS NULL
    UNION ALL SELECT 'products', 'price', 'NOT_NULL', product_id FROM products WHERE price IS NULL
    UNION ALL SELECT 'order_items', 'quantity', 'NOT_NULL', order_item_id FROM order_items WHERE quantity IS NULL
    UNION ALL SELECT 'order_items', 'price', 'NOT_NULL', order_item_id FROM order_items WHERE price IS NULL
    UNION ALL SELECT 'payments', 'amount', 'NOT_NULL', payment_id FROM payments WHERE amount IS NULL
    UNION ALL SELECT 'categories', 'name', 'MAX_LENGTH', category_id FROM categories WHERE len(name) > 50
    UNION ALL SELECT 'customers', 'first_name', 'MAX_LENGTH', customer_id FROM customers WHERE len(first_name) > 50
    UNION ALL SELECT 'customers', 'last_name', 'MAX_LENGTH', customer_id FROM customers WHERE len(last_name) > 50
    UNION ALL SELECT 'customers', 'email', 'MAX_LENGTH', customer_id FROM customers WHERE len(email) > 100
    UNION ALL SELECT 'legacy_customers', 'email', 'MAX_LENGTH', customer_id FROM legacy_customers WHERE len(email) > 100
    UNION ALL SELECT 'products', 'name', 'MAX_LENGTH', product_id FROM products WHERE len(name) > 100
    UNION ALL SELECT 'shop_orders', 'status', 'MAX_LENGTH', order_id FROM shop_orders WHERE len(status) > 20
    UNION ALL SELECT 'payments', 'payment_method', 'MAX_LENGTH', payment_id FROM payments WHERE len(payment_method) > 20
    UNION ALL SELECT 'payments', 'status', 'MAX_LENGTH', payment_id FROM payments WHERE len(status) > 20
) violations (table_name, column_name, rule, row_id)
GROUP BY ALL
