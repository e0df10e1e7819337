WITH a AS (
    SELECT sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS revenue,
           nullif(count(DISTINCT order_id) FILTER (WHERE order_status_group = 'Completed'), 0) AS orders,
           nullif(count(*) FILTER (WHERE order_status_group = 'Completed'), 0) AS items
    FROM fact_sales
)
SELECT revenue AS completed_item_revenue, orders::BIGINT AS completed_orders, items::BIGINT AS completed_items_sold,
       CASE WHEN orders <> 0 THEN revenue::DOUBLE / orders END AS average_order_value
FROM a
