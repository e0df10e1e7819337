SELECT 'analytics.dim_customer' AS table_name, count(*)::BIGINT AS row_count FROM dim_customer
UNION ALL SELECT 'analytics.dim_product', count(*) FROM dim_product
UNION ALL SELECT 'analytics.dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'analytics.dim_date', count(*) FROM dim_date
UNION ALL SELECT 'analytics.fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'analytics.fact_order_payment', count(*) FROM fact_order_payment
UNION ALL SELECT 'analytics.fact_reviews', count(*) FROM fact_reviews
