WITH rows AS (SELECT f.*, s.seller_state FROM fact_sales f LEFT JOIN seller_states s ON f.seller_id = s.seller_id),
a AS (
    SELECT seller_state, seller_id,
           nullif(count(DISTINCT order_id) FILTER (WHERE order_status_group = 'Completed'), 0) AS orders,
           sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS revenue,
           nullif(count(*) FILTER (WHERE order_status_group = 'Completed'), 0) AS items
    FROM rows GROUP BY seller_state, seller_id
)
SELECT seller_state, seller_id, orders::BIGINT AS completed_orders, revenue AS completed_item_revenue,
       items::BIGINT AS completed_items_sold
FROM a WHERE orders IS NOT NULL OR revenue IS NOT NULL OR items IS NOT NULL
