WITH rows AS (
    SELECT f.*, c.product_category FROM fact_sales f LEFT JOIN product_categories c ON f.product_id = c.product_id
),
g AS (
    SELECT product_category,
           sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS revenue
    FROM rows WHERE product_category <> 'Unknown' GROUP BY product_category
),
t AS (SELECT sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS total FROM fact_sales)
SELECT product_category, revenue AS completed_item_revenue,
       CASE WHEN total <> 0 THEN revenue::DOUBLE / total::DOUBLE END AS revenue_contribution_pct
FROM g, t WHERE revenue IS NOT NULL
