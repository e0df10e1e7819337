WITH per_order AS (
    SELECT c.product_category, f.order_id,
           max(CASE WHEN f.is_late_delivery IS NOT NULL THEN 1 ELSE 0 END) AS delivered,
           max(CASE WHEN f.is_late_delivery = 1 THEN 1 ELSE 0 END) AS late,
           max(CASE WHEN f.is_late_delivery IS NOT NULL THEN f.total_delivery_days END) AS days
    FROM fact_sales f LEFT JOIN product_categories c ON f.product_id = c.product_id
    GROUP BY c.product_category, f.order_id
)
SELECT product_category,
       count(*) FILTER (WHERE delivered = 1)::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE late = 1)::BIGINT AS late_orders,
       CASE WHEN count(*) FILTER (WHERE delivered = 1) <> 0
            THEN (count(*) FILTER (WHERE late = 1))::DOUBLE / count(*) FILTER (WHERE delivered = 1) END AS late_order_share,
       CASE WHEN count(days) FILTER (WHERE delivered = 1) > 0
            THEN (sum(days) FILTER (WHERE delivered = 1))::DOUBLE / count(days) FILTER (WHERE delivered = 1) END AS average_delivery_days
FROM per_order GROUP BY product_category
