WITH g AS (
    SELECT is_late_delivery, nullif(count(DISTINCT order_id), 0) AS reviewed FROM fact_reviews GROUP BY is_late_delivery
),
t AS (
    SELECT nullif(count(DISTINCT order_id) FILTER (WHERE is_late_delivery IS NOT NULL), 0) AS delivered,
           nullif(count(DISTINCT order_id) FILTER (WHERE is_late_delivery = 1), 0) AS late
    FROM fact_reviews
)
SELECT is_late_delivery, reviewed::BIGINT AS reviewed_orders, delivered::BIGINT AS delivered_reviewed_orders,
       late::BIGINT AS late_delivered_orders,
       CASE WHEN delivered <> 0 THEN late::DOUBLE / delivered END AS late_delivery_pct
FROM g, t
WHERE reviewed IS NOT NULL OR delivered IS NOT NULL OR late IS NOT NULL
