WITH ids AS (
    SELECT order_id FROM shop_orders UNION SELECT order_id FROM order_items
    UNION SELECT order_id FROM order_payments UNION SELECT order_id FROM order_reviews
),
o AS (SELECT order_id, count(*) AS n, bool_or(order_status_group = 'Completed') AS completed FROM stg_orders GROUP BY order_id),
i AS (SELECT order_id, count(*) AS n, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS item_value FROM order_items GROUP BY order_id),
p AS (SELECT order_id, count(*) AS n, sum(payment_value) AS payment_value FROM order_payments GROUP BY order_id),
r AS (SELECT order_id, count(*) AS n FROM order_reviews GROUP BY order_id)
SELECT ids.order_id, coalesce(o.n, 0) AS order_rows, coalesce(i.n, 0) AS item_rows, coalesce(p.n, 0) AS payment_rows,
       coalesce(r.n, 0) AS review_rows, completed, item_value::DECIMAL(38,2) AS item_value, payment_value::DECIMAL(38,2) AS payment_value
FROM ids
LEFT JOIN o ON ids.order_id IS NOT DISTINCT FROM o.order_id
LEFT JOIN i ON ids.order_id IS NOT DISTINCT FROM i.order_id
LEFT JOIN p ON ids.order_id IS NOT DISTINCT FROM p.order_id
LEFT JOIN r ON ids.order_id IS NOT DISTINCT FROM r.order_id
WHERE ids.order_id IS NULL OR o.n IS NULL OR i.n IS NULL OR p.n IS NULL OR r.n IS NULL
