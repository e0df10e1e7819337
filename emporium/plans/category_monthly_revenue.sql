WITH rows AS (SELECT f.*, c.product_category FROM fact_sales f LEFT JOIN product_categories c ON f.product_id = c.product_id),
a AS (
    SELECT product_category, strftime(purchase_date, '%Y-%m') AS year_month,
           sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS revenue,
           nullif(count(DISTINCT order_id) FILTER (WHERE order_status_group = 'Completed'), 0) AS orders
    FROM rows GROUP BY 1, 2
)
SELECT product_category, year_month, revenue AS completed_item_revenue, orders::BIGINT AS completed_orders
FROM a WHERE revenue IS NOT NULL OR orders IS NOT NULL
