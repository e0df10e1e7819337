SELECT
    (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id))::BIGINT AS sales_rows_without_customer,
    (SELECT count(*) FROM fact_order_payment f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id))::BIGINT AS payment_rows_without_customer,
    (SELECT count(*) FROM fact_reviews f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id))::BIGINT AS review_rows_without_customer,
    (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id))::BIGINT AS sales_rows_without_product,
    (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.seller_id = f.seller_id))::BIGINT AS sales_rows_without_seller,
    (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.calendar_date = f.purchase_date))::BIGINT AS sales_rows_without_date,
    (SELECT count(*) FROM fact_order_payment f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.calendar_date = f.purchase_date))::BIGINT AS payment_rows_without_date,
    (SELECT count(*) FROM fact_reviews f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.calendar_date = f.purchase_date))::BIGINT AS review_rows_without_date
