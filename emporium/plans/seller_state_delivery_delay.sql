WITH routes AS (
    SELECT DISTINCT o.order_id, s.seller_state, c.customer_state, o.purchase_date AS p,
           o.order_delivered_carrier_date::DATE AS h, o.order_delivered_customer_date::DATE AS d
    FROM stg_orders o
    JOIN stg_order_items i ON o.order_id = i.order_id
    LEFT JOIN seller_states s ON i.seller_id = s.seller_id
    LEFT JOIN customer_states c ON o.customer_id = c.customer_id
    WHERE o.order_delivered_carrier_date IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS delivered_orders, avg(d - h) AS average_carrier_days, avg(h - p) AS average_seller_days
FROM routes GROUP BY seller_state, customer_state
