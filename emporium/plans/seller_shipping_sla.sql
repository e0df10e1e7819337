WITH pairs AS (
    SELECT i.seller_id, i.shipping_limit_date, o.order_delivered_carrier_date AS carrier
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
    WHERE i.seller_id IS NOT NULL
)
SELECT seller_id, count(*)::BIGINT AS items,
       count(*) FILTER (WHERE carrier IS NOT NULL AND shipping_limit_date IS NOT NULL)::BIGINT AS items_with_both,
       count(*) FILTER (WHERE carrier > shipping_limit_date)::BIGINT AS items_shipped_late,
       CASE WHEN count(*) FILTER (WHERE carrier IS NOT NULL AND shipping_limit_date IS NOT NULL) > 0
            THEN (count(*) FILTER (WHERE carrier > shipping_limit_date))::DOUBLE
                 / count(*) FILTER (WHERE carrier IS NOT NULL AND shipping_limit_date IS NOT NULL) END AS late_shipping_share
FROM pairs GROUP BY seller_id
