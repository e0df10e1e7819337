WITH g AS (
    SELECT order_status_group, nullif(count(*), 0) AS items_sold, sum(price)::DECIMAL(38,2) AS item_revenue
    FROM fact_sales GROUP BY order_status_group
),
c AS (
    SELECT nullif(count(DISTINCT order_id) FILTER (WHERE order_status_group = 'Completed'), 0) AS completed_orders,
           sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS completed_item_revenue
    FROM fact_sales
)
SELECT order_status_group, items_sold::BIGINT AS items_sold, item_revenue,
       completed_orders::BIGINT AS completed_orders, completed_item_revenue
FROM g, c
WHERE items_sold IS NOT NULL OR item_revenue IS NOT NULL OR completed_orders IS NOT NULL OR completed_item_revenue IS NOT NULL
