WITH rows AS (
    SELECT f.*, s.seller_state, c.customer_state
    FROM fact_sales f
    LEFT JOIN seller_states s ON f.seller_id = s.seller_id
    LEFT JOIN customer_states c ON f.customer_id = c.customer_id
    WHERE f.order_status_group = 'Completed'
)
SELECT seller_state, customer_state, count(*)::BIGINT AS completed_items,
       sum(price)::DECIMAL(38,2) AS completed_item_revenue,
       count(is_late_delivery)::BIGINT AS delivered_items,
       count(*) FILTER (WHERE is_late_delivery = 1)::BIGINT AS late_items,
       CASE WHEN count(is_late_delivery) <> 0
            THEN (count(*) FILTER (WHERE is_late_delivery = 1))::DOUBLE / count(is_late_delivery) END AS late_item_share
FROM rows GROUP BY seller_state, customer_state
