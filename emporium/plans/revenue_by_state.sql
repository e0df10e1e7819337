WITH rows AS (SELECT f.*, s.customer_state FROM fact_sales f LEFT JOIN customer_states s ON f.customer_id = s.customer_id),
a AS (
    SELECT customer_state,
           sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS revenue,
           nullif(count(DISTINCT order_id) FILTER (WHERE order_status_group = 'Completed'), 0) AS orders
    FROM rows GROUP BY customer_state
)
SELECT customer_state, revenue AS completed_item_revenue, orders::BIGINT AS completed_orders
FROM a WHERE revenue IS NOT NULL OR orders IS NOT NULL
