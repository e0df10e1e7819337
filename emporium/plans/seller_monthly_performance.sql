WITH pairs AS (
    SELECT i.seller_id, strftime(o.purchase_date, '%Y-%m') AS year_month, i.order_id, i.price,
           o.order_status_group = 'Completed' AS done,
           o.order_delivered_carrier_date IS NOT NULL AND i.shipping_limit_date IS NOT NULL AS both_dates,
           o.order_delivered_carrier_date > i.shipping_limit_date AS shipped_late
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
    WHERE i.seller_id IS NOT NULL
)
SELECT seller_id, year_month,
       count(DISTINCT order_id) FILTER (WHERE done)::BIGINT AS completed_orders,
       sum(price) FILTER (WHERE done)::DECIMAL(38,2) AS completed_item_revenue,
       count(*) FILTER (WHERE done)::BIGINT AS completed_items_sold,
       count(*) FILTER (WHERE both_dates)::BIGINT AS items_with_both,
       count(*) FILTER (WHERE both_dates AND shipped_late)::BIGINT AS items_shipped_late,
       CASE WHEN count(*) FILTER (WHERE both_dates) > 0
            THEN (count(*) FILTER (WHERE both_dates AND shipped_late))::DOUBLE / count(*) FILTER (WHERE both_dates) END
           AS late_shipping_share
FROM pairs GROUP BY seller_id, year_month
