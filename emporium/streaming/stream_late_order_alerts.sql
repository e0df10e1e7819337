WITH today AS (
    SELECT max(greatest(order_purchase_timestamp, order_delivered_carrier_date, order_delivered_customer_date))::DATE AS t
    FROM shop_orders
),
known AS (
    SELECT order_id, max(order_estimated_delivery_date)::DATE AS e,
           min(order_delivered_carrier_date)::DATE AS h, min(order_delivered_customer_date)::DATE AS d,
           coalesce(bool_or(lower(trim(order_status)) IN ('canceled', 'unavailable')), false) AS stopped
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, e + 1 AS alert_date, coalesce(h <= e, false) AS handed_over
FROM known, today
WHERE e < t AND (d IS NULL OR d > e) AND NOT stopped
