WITH spans AS (
    SELECT DISTINCT order_id, purchase_date AS p, order_delivered_customer_date::DATE AS d, order_estimated_delivery_date::DATE AS e
    FROM stg_orders WHERE purchase_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(least(p, d))::TIMESTAMP, max(greatest(p, d))::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
    FROM spans HAVING count(*) > 0
)
SELECT day AS calendar_date,
       count(*) FILTER (WHERE p = day) AS orders_placed,
       count(*) FILTER (WHERE d = day) AS orders_delivered,
       count(*) FILTER (WHERE p <= day AND day < d) AS open_orders,
       count(*) FILTER (WHERE p <= day AND day < d AND e <= day) AS overdue_orders
FROM days CROSS JOIN spans GROUP BY day
