WITH g AS (
    SELECT payment_count, nullif(count(DISTINCT order_id), 0) AS paid,
           nullif(count(DISTINCT order_id) FILTER (WHERE order_status_group = 'Completed'), 0) AS completed
    FROM fact_order_payment GROUP BY payment_count
),
t AS (SELECT nullif(count(*) FILTER (WHERE payment_count > 1), 0) AS multi FROM fact_order_payment)
SELECT payment_count, paid::BIGINT AS paid_orders, completed::BIGINT AS completed_payment_orders,
       multi::BIGINT AS multi_payment_orders,
       CASE WHEN completed <> 0 THEN multi::DOUBLE / completed END AS multi_payment_order_pct
FROM g, t
WHERE paid IS NOT NULL OR completed IS NOT NULL OR multi IS NOT NULL
