WITH rows AS (SELECT f.*, c.product_category FROM fact_sales f LEFT JOIN product_categories c ON f.product_id = c.product_id),
a AS (
    SELECT product_category, sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS revenue
    FROM rows GROUP BY product_category
),
r AS (
    SELECT product_category, revenue,
           row_number() OVER (ORDER BY revenue DESC, product_category ASC NULLS LAST) AS revenue_rank,
           sum(revenue) OVER () AS total,
           sum(revenue) OVER (ORDER BY revenue DESC, product_category ASC NULLS LAST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM a WHERE revenue IS NOT NULL
)
SELECT product_category, revenue AS completed_item_revenue, revenue_rank::INTEGER AS revenue_rank,
       CASE WHEN total <> 0 THEN revenue::DOUBLE / total::DOUBLE END AS revenue_share,
       CASE WHEN total <> 0 THEN running::DOUBLE / total::DOUBLE END AS cumulative_share
FROM r
