WITH a AS (
    SELECT count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS paid,
           count(DISTINCT order_id) FILTER (WHERE payment_methods LIKE '%, %') AS multi
    FROM fact_order_payment
)
SELECT coalesce(paid, 0)::BIGINT AS paid_orders, coalesce(multi, 0)::BIGINT AS multi_method_orders,
       CASE WHEN paid <> 0 THEN multi::DOUBLE / paid END AS multi_method_share
FROM a
