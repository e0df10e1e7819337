SELECT purchase_date,
       sum(price)::DECIMAL(38,2) AS completed_item_revenue,
       count(DISTINCT order_id)::BIGINT AS completed_orders,
       count(*)::BIGINT AS completed_items_sold
FROM fact_sales
WHERE order_status_group = 'Completed'
GROUP BY purchase_date
