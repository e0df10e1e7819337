WITH deviations AS (
    SELECT 'dq_dup_customer' AS name, (SELECT count(*) FROM (SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING count(*) > 1))::DECIMAL(38,2) AS deviation
    UNION ALL SELECT 'dq_dup_product', (SELECT count(*) FROM (SELECT product_id FROM dim_product GROUP BY product_id HAVING count(*) > 1))
    UNION ALL SELECT 'dq_dup_seller', (SELECT count(*) FROM (SELECT seller_id FROM dim_seller GROUP BY seller_id HAVING count(*) > 1))
    UNION ALL SELECT 'dq_dup_date', (SELECT count(*) FROM (SELECT calendar_date FROM dim_date GROUP BY calendar_date HAVING count(*) > 1))
    UNION ALL SELECT 'dq_sales_grain', (SELECT count(*) FROM (SELECT order_id, order_item_id FROM fact_sales GROUP BY order_id, order_item_id HAVING count(*) > 1))
    UNION ALL SELECT 'dq_payment_grain', (SELECT count(*) FROM (SELECT order_id FROM fact_order_payment GROUP BY order_id HAVING count(*) > 1))
    UNION ALL SELECT 'dq_review_grain', (SELECT count(*) FROM (SELECT order_id, review_id FROM fact_reviews GROUP BY order_id, review_id HAVING count(*) > 1))
    UNION ALL SELECT 'sales_rows_without_customer', (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id))
    UNION ALL SELECT 'payment_rows_without_customer', (SELECT count(*) FROM fact_order_payment f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id))
    UNION ALL SELECT 'review_rows_without_customer', (SELECT count(*) FROM fact_reviews f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id))
    UNION ALL SELECT 'sales_rows_without_product', (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id))
    UNION ALL SELECT 'sales_rows_without_seller', (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.seller_id = f.seller_id))
    UNION ALL SELECT 'sales_rows_without_date', (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.calendar_date = f.purchase_date))
    UNION ALL SELECT 'payment_rows_without_date', (SELECT count(*) FROM fact_order_payment f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.calendar_date = f.purchase_date))
    UNION ALL SELECT 'review_rows_without_date', (SELECT count(*) FROM fact_reviews f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.calendar_date = f.purchase_date))
    UNION ALL SELECT 'dq_gross_value', (SELECT count(*) FROM stg_order_items WHERE gross_item_value IS NOT NULL AND gross_item_value <> coalesce(price, 0) + coalesce(freight_value, 0))
    UNION ALL SELECT 'dq_late_flag', (SELECT count(*) FROM stg_orders WHERE (days_vs_estimate > 0 AND is_late_delivery IS NOT NULL AND is_late_delivery <> 1)
                                                                     OR (days_vs_estimate <= 0 AND is_late_delivery IS NOT NULL AND is_late_delivery <> 0))
    UNION ALL SELECT 'dq_delivery_label', (SELECT count(*) FROM stg_orders WHERE (is_late_delivery = 1 AND delivery_performance IS NOT NULL AND delivery_performance <> 'Late')
                                                                          OR (is_late_delivery = 0 AND delivery_performance IS NOT NULL AND delivery_performance <> 'On time'))
    UNION ALL SELECT 'fact_sales_missing_keys', (SELECT count(*) FROM fact_sales WHERE order_id IS NULL OR order_item_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR seller_id IS NULL)
    UNION ALL SELECT 'payment_fact_missing_keys', (SELECT count(*) FROM fact_order_payment WHERE order_id IS NULL OR customer_id IS NULL)
    UNION ALL SELECT 'review_fact_missing_keys', (SELECT count(*) FROM fact_reviews WHERE order_id IS NULL OR customer_id IS NULL)
    UNION ALL SELECT 'dq_items_raw_vs_staging', abs((SELECT count(*) FROM stg_order_items) - (SELECT count(*) FROM order_items))
    UNION ALL SELECT 'dq_items_staging_vs_fact', abs((SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM stg_order_items))
    UNION ALL SELECT 'dq_payments_raw_vs_staging', abs(round((SELECT sum(total_payment_value) FROM stg_order_payments) - (SELECT sum(payment_value) FROM order_payments), 2))
    UNION ALL SELECT 'dq_payments_staging_vs_fact', abs(round((SELECT sum(total_payment_value) FROM fact_order_payment) - (SELECT sum(total_payment_value) FROM stg_order_payments), 2))
    UNION ALL SELECT 'dq_revenue_staging_vs_fact', abs(round((SELECT sum(price) FROM fact_sales) - (SELECT sum(price) FROM stg_order_items), 2))
)
SELECT name AS "check", deviation::DECIMAL(38,2) AS deviation, coalesce(deviation = 0, false) AS passed
FROM deviations
