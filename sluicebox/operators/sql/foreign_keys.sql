-- Every non-null reference from a child row to a parent, and whether that parent exists.
SELECT * FROM (
    SELECT 'products', 'category_id', product_id, 'categories', category_id,
        category_id IN (SELECT category_id FROM categories) FROM products
    UNION ALL SELECT 'inventory', 'product_id', product_id, 'products', product_id,
        product_id IN (SELECT product_id FROM products) FROM inventory
    UNION ALL SELECT 'order_items', 'product_id', order_item_id, 'products', product_id,
        product_id IN (SELECT product_id FROM products) FROM order_items
    UNION ALL SELECT 'shop_orders', 'customer_id', order_id, 'customers', customer_id,
        customer_id IN (SELECT customer_id FROM customers) FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_id', order_item_id, 'shop_orders', order_id,
        order_id IN (SELECT order_id FROM shop_orders) FROM order_items
    UNION ALL SELECT 'payments', 'order_id', payment_id, 'shop_orders', order_id,
        order_id IN (SELECT order_id FROM shop_orders) FROM payments
) links (table_name, column_name, row_id, parent_table, parent_id, parent_exists)
WHERE parent_id IS NOT NULL
