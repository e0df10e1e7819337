WITH rows AS (SELECT f.*, c.product_category FROM fact_sales f LEFT JOIN product_categories c ON f.product_id = c.product_id),
a AS (
    SELECT product_category,
           sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS revenue,
           nullif(count(*) FILTER (WHERE order_status_group = 'Completed'), 0) AS items,
           sum(price)::DECIMAL(38,2) AS all_revenue, nullif(count(*), 0) AS all_items
    FROM rows GROUP BY product_category
),
t AS (SELECT sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS total FROM fact_sales)
SELECT product_category, revenue AS completed_item_revenue, items::BIGINT AS completed_items_sold,
       CASE WHEN all_items <> 0 THEN all_revenue::DOUBLE / all_items END AS average_selling_price,
       CASE WHEN total <> 0 THEN revenue::DOUBLE / total::DOUBLE END AS revenue_contribution_pct
FROM a, t
WHERE revenue IS NOT NULL OR items IS NOT NULL OR all_items IS NOT NULL OR all_revenue IS NOT NULL
