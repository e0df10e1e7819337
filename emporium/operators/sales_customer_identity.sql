SELECT f.order_id, f.order_item_id, f.customer_id, d.customer_unique_id
FROM fact_sales f
LEFT JOIN dim_customer d ON f.customer_id = d.customer_id
