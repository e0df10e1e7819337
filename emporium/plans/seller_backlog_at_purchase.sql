WITH spans AS (
    SELECT order_id, min(order_purchase_timestamp) AS bought, max(order_delivered_carrier_date) AS handed_over
    FROM shop_orders GROUP BY order_id
    HAVING max(order_delivered_carrier_date) > min(order_purchase_timestamp)
),
sales AS (
    SELECT i.seller_id, i.order_id, min(i.shipping_limit_date) AS deadline, s.bought, s.handed_over
    FROM order_items i JOIN spans s ON i.order_id = s.order_id
    WHERE i.seller_id IS NOT NULL
    GROUP BY i.seller_id, i.order_id, s.bought, s.handed_over
)
SELECT a.seller_id, a.order_id, count(b.order_id) AS waiting_orders, any_value(a.handed_over > a.deadline) AS missed_deadline
FROM sales a
LEFT JOIN sales b ON a.seller_id = b.seller_id AND a.order_id <> b.order_id AND b.bought <= a.bought AND a.bought < b.handed_over
GROUP BY a.seller_id, a.order_id
