SELECT count(DISTINCT customer_id)::BIGINT AS customer_records, count(DISTINCT customer_unique_id)::BIGINT AS unique_customers FROM dim_customer
