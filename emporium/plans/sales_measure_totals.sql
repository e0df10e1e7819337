WITH s AS (
    SELECT nullif(count(DISTINCT order_id), 0) AS total_orders,
           sum(price)::DECIMAL(38,2) AS item_revenue,
           nullif(count(*), 0) AS items_sold,
           nullif(count(DISTINCT order_id) FILTER (WHERE order_status_group = 'Completed'), 0) AS completed_orders,
           sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS completed_item_revenue,
           nullif(count(*) FILTER (WHERE order_status_group = 'Completed'), 0) AS completed_items_sold
    FROM fact_sales
),
p AS (
    SELECT nullif(count(DISTINCT person) + max(CASE WHEN person IS NULL THEN 1 ELSE 0 END), 0) AS people
    FROM sales_people WHERE order_status_group = 'Completed'
),
r AS (
    SELECT nullif(count(*), 0) AS repeaters FROM (
        SELECT person FROM sales_people WHERE order_status_group = 'Completed'
        GROUP BY person HAVING count(DISTINCT order_id) > 1)
)
SELECT total_orders::BIGINT AS total_orders, item_revenue, items_sold::BIGINT AS items_sold,
       completed_orders::BIGINT AS completed_orders, completed_item_revenue,
       completed_items_sold::BIGINT AS completed_items_sold,
       CASE WHEN items_sold <> 0 THEN item_revenue::DOUBLE / items_sold END AS average_selling_price,
       CASE WHEN completed_item_revenue <> 0 THEN completed_item_revenue::DOUBLE / completed_item_revenue::DOUBLE END AS revenue_contribution_pct,
       people::BIGINT AS completed_unique_customers, repeaters::BIGINT AS repeat_customers,
       CASE WHEN people <> 0 THEN repeaters::DOUBLE / people END AS repeat_customer_rate,
       CASE WHEN people <> 0 THEN completed_item_revenue::DOUBLE / people END AS revenue_per_customer,
       CASE WHEN people <> 0 THEN people::DOUBLE / people END AS customer_contribution_pct
FROM s, p, r
