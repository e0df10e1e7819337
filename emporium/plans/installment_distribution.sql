WITH a AS (
    SELECT max_installments,
           nullif(count(DISTINCT order_id) FILTER (WHERE order_status_group = 'Completed'), 0) AS completed,
           sum(total_payment_value) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS completed_value
    FROM fact_order_payment GROUP BY max_installments
)
SELECT max_installments, completed::BIGINT AS completed_payment_orders, completed_value AS completed_payment_value,
       CASE WHEN completed <> 0 THEN completed_value::DOUBLE / completed END AS completed_average_payment
FROM a WHERE completed IS NOT NULL OR completed_value IS NOT NULL
