WITH s AS (
    SELECT strftime(purchase_date, '%Y-%m') AS year_month,
           sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS revenue,
           nullif(count(DISTINCT order_id) FILTER (WHERE order_status_group = 'Completed'), 0) AS orders
    FROM fact_sales GROUP BY 1
),
p AS (
    SELECT strftime(purchase_date, '%Y-%m') AS year_month,
           sum(total_payment_value) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS paid_value,
           nullif(count(DISTINCT order_id), 0) AS paid
    FROM fact_order_payment GROUP BY 1
),
r AS (
    SELECT strftime(purchase_date, '%Y-%m') AS year_month,
           nullif(count(DISTINCT order_id), 0) AS reviewed,
           CASE WHEN count(review_score) > 0 THEN sum(review_score)::DOUBLE / count(review_score) END AS score
    FROM fact_reviews GROUP BY 1
),
months AS (SELECT year_month FROM s UNION SELECT year_month FROM p UNION SELECT year_month FROM r)
SELECT m.year_month, s.revenue AS completed_item_revenue, s.orders::BIGINT AS completed_orders,
       p.paid_value AS completed_payment_value, p.paid::BIGINT AS paid_orders,
       r.reviewed::BIGINT AS reviewed_orders, r.score AS average_review_score
FROM months m
LEFT JOIN s ON m.year_month IS NOT DISTINCT FROM s.year_month
LEFT JOIN p ON m.year_month IS NOT DISTINCT FROM p.year_month
LEFT JOIN r ON m.year_month IS NOT DISTINCT FROM r.year_month
WHERE s.revenue IS NOT NULL OR s.orders IS NOT NULL OR p.paid_value IS NOT NULL OR p.paid IS NOT NULL
   OR r.reviewed IS NOT NULL OR r.score IS NOT NULL
