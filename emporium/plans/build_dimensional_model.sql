SELECT 'dim_customer' AS table_name, count(*)::BIGINT AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'fact_order_payment', count(*) FROM fact_order_payment
UNION ALL SELECT 'fact_reviews', count(*) FROM fact_reviews
