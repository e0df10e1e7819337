WITH a AS (
    SELECT strftime(purchase_date, '%Y-%m') AS year_month,
           nullif(count(DISTINCT order_id) FILTER (WHERE is_late_delivery IS NOT NULL), 0) AS delivered,
           nullif(count(DISTINCT order_id) FILTER (WHERE is_late_delivery = 1), 0) AS late
    FROM fact_reviews GROUP BY 1
)
SELECT year_month, delivered::BIGINT AS delivered_reviewed_orders, late::BIGINT AS late_delivered_orders,
       CASE WHEN delivered <> 0 THEN late::DOUBLE / delivered END AS late_delivery_pct
FROM a WHERE delivered IS NOT NULL OR late IS NOT NULL
