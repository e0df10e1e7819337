WITH limit_checks AS (
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE length(customer_id) > 32) AS violations FROM customers
    UNION ALL SELECT 'customers', 'customer_unique_id', count(*) FILTER (WHERE length(customer_unique_id) > 32) FROM customers
    UNION ALL SELECT 'customers', 'customer_city', count(*) FILTER (WHERE length(customer_city) > 100) FROM customers
    UNION ALL SELECT 'customers', 'customer_state', count(*) FILTER (WHERE length(customer_state) > 2) FROM customers
    UNION ALL SELECT 'shop_orders', 'order_id', count(*) FILTER (WHERE length(order_id) > 32) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 32) FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'order_status', count(*) FILTER (WHERE length(order_status) > 20) FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_id', count(*) FILTER (WHERE length(order_id) > 32) FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', count(*) FILTER (WHERE length(product_id) > 32) FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', count(*) FILTER (WHERE length(seller_id) > 32) FROM order_items
    UNION ALL SELECT 'order_payments', 'order_id', count(*) FILTER (WHERE length(order_id) > 32) FROM order_payments
    UNION ALL SELECT 'order_payments', 'payment_type', count(*) FILTER (WHERE length(payment_type) > 20) FROM order_payments
)
SELECT table_name, column_name, violations::BIGINT AS violations FROM limit_checks WHERE violations > 0
