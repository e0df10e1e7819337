WITH a AS (
    SELECT seller_id,
           sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS revenue,
           nullif(count(DISTINCT order_id) FILTER (WHERE order_status_group = 'Completed'), 0) AS orders
    FROM fact_sales WHERE seller_id IS NOT NULL GROUP BY seller_id
),
t AS (SELECT sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS total FROM fact_sales),
r AS (
    SELECT row_number() OVER (ORDER BY revenue DESC, seller_id ASC) AS seller_rank, seller_id, revenue, orders, total
    FROM a, t WHERE revenue IS NOT NULL
)
SELECT seller_rank::INTEGER AS seller_rank, seller_id, revenue AS completed_item_revenue,
       orders::BIGINT AS completed_orders,
       CASE WHEN total <> 0 THEN revenue::DOUBLE / total::DOUBLE END AS revenue_share
FROM r WHERE seller_rank <= 10
