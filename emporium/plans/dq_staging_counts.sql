SELECT 'staging.customers' AS table_name, count(*)::BIGINT AS row_count FROM stg_customers
UNION ALL SELECT 'staging.sellers', count(*) FROM stg_sellers
UNION ALL SELECT 'staging.products', count(*) FROM stg_products
UNION ALL SELECT 'staging.order_items', count(*) FROM stg_order_items
UNION ALL SELECT 'staging.order_payments', count(*) FROM stg_order_payments
UNION ALL SELECT 'staging.order_reviews', count(*) FROM stg_order_reviews
UNION ALL SELECT 'staging.orders', count(*) FROM stg_orders
