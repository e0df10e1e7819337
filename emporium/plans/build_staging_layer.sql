SELECT 'customers' AS table_name, count(*)::BIGINT AS row_count FROM stg_customers
UNION ALL SELECT 'sellers', count(*) FROM stg_sellers
UNION ALL SELECT 'products', count(*) FROM stg_products
UNION ALL SELECT 'order_items', count(*) FROM stg_order_items
UNION ALL SELECT 'order_payments', count(*) FROM stg_order_payments
UNION ALL SELECT 'order_reviews', count(*) FROM stg_order_reviews
UNION ALL SELECT 'orders', count(*) FROM stg_orders
