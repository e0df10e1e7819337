SELECT count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS item_rows,
       count(DISTINCT customer_id)::BIGINT AS customer_records, count(DISTINCT product_id)::BIGINT AS products,
       count(DISTINCT seller_id)::BIGINT AS sellers, round(sum(price), 2)::DECIMAL(38,2) AS item_revenue
FROM fact_sales
