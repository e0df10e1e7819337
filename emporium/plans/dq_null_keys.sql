SELECT
    (SELECT count(*) FROM fact_sales WHERE order_id IS NULL OR order_item_id IS NULL OR customer_id IS NULL
                                         OR product_id IS NULL OR seller_id IS NULL)::BIGINT AS fact_sales_missing_keys,
    (SELECT count(*) FROM fact_order_payment WHERE order_id IS NULL OR customer_id IS NULL)::BIGINT AS payment_fact_missing_keys,
    (SELECT count(*) FROM fact_reviews WHERE order_id IS NULL OR customer_id IS NULL)::BIGINT AS review_fact_missing_keys
