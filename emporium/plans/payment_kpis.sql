WITH a AS (
    SELECT nullif(count(DISTINCT order_id) FILTER (WHERE order_status_group = 'Completed'), 0) AS completed,
           sum(total_payment_value) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS completed_value,
           CASE WHEN count(max_installments) > 0 THEN sum(max_installments)::DOUBLE / count(max_installments) END AS inst,
           nullif(count(*) FILTER (WHERE payment_count > 1), 0) AS multi
    FROM fact_order_payment
)
SELECT completed_value AS completed_payment_value,
       CASE WHEN completed <> 0 THEN completed_value::DOUBLE / completed END AS completed_average_payment,
       inst AS average_installments, multi::BIGINT AS multi_payment_orders,
       CASE WHEN completed <> 0 THEN multi::DOUBLE / completed END AS multi_payment_order_pct
FROM a
