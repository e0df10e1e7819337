WITH a AS (
    SELECT payment_methods,
           nullif(count(DISTINCT order_id) FILTER (WHERE order_status_group = 'Completed'), 0) AS completed,
           sum(total_payment_value) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS completed_value
    FROM fact_order_payment GROUP BY payment_methods
)
SELECT payment_methods, completed::BIGINT AS completed_payment_orders, completed_value AS completed_payment_value
FROM a WHERE completed IS NOT NULL OR completed_value IS NOT NULL
