SELECT 'raw.customers' AS table_name, count(*)::BIGINT AS row_count FROM customers
UNION ALL SELECT 'raw.order_items', count(*) FROM order_items
UNION ALL SELECT 'raw.order_payments', count(*) FROM order_payments
UNION ALL SELECT 'raw.order_reviews', count(*) FROM order_reviews
UNION ALL SELECT 'raw.orders', count(*) FROM shop_orders
UNION ALL SELECT 'raw.products', count(*) FROM products
UNION ALL SELECT 'raw.sellers', count(*) FROM sellers
