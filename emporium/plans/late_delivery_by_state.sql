WITH rows AS (SELECT f.*, s.customer_state FROM fact_reviews f LEFT JOIN customer_states s ON f.customer_id = s.customer_id),
a AS (
    SELECT customer_state,
           nullif(count(DISTINCT order_id) FILTER (WHERE is_late_delivery IS NOT NULL), 0) AS delivered,
           nullif(count(DISTINCT order_id) FILTER (WHERE is_late_delivery = 1), 0) AS late
    FROM rows GROUP BY customer_state
)
SELECT customer_state, delivered::BIGINT AS delivered_reviewed_orders, late::BIGINT AS late_delivered_orders,
       CASE WHEN delivered >= 100 THEN late::DOUBLE / delivered END AS late_delivery_pct_min_100
FROM a WHERE delivered IS NOT NULL OR late IS NOT NULL
