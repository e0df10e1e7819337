WITH items AS (
    SELECT order_id, sum(gross_item_value) AS item_value FROM stg_order_items WHERE order_id IS NOT NULL GROUP BY order_id
),
rows AS (
    SELECT strftime(o.purchase_date, '%Y-%m') AS year_month, i.item_value, p.total_payment_value
    FROM stg_orders o
    JOIN items i ON o.order_id = i.order_id
    JOIN stg_order_payments p ON o.order_id = p.order_id
)
SELECT year_month, count(*)::BIGINT AS orders,
       sum(item_value)::DECIMAL(38,2) AS item_value,
       sum(total_payment_value)::DECIMAL(38,2) AS payment_value,
       (sum(total_payment_value) - sum(item_value))::DECIMAL(38,2) AS payment_gap,
       count(*) FILTER (WHERE total_payment_value > item_value)::BIGINT AS overpaid_orders,
       count(*) FILTER (WHERE total_payment_value < item_value)::BIGINT AS underpaid_orders
FROM rows GROUP BY year_month
