WITH completed AS (
    SELECT row_number() OVER () AS row_id, order_id, customer_id, product_id, price, strftime(purchase_date, '%Y-%m') AS year_month
    FROM fact_sales WHERE order_status_group = 'Completed'
),
levels AS (
    SELECT m AS by_month, s AS by_state, c AS by_category
    FROM (VALUES (true), (false)) a(m), (VALUES (true), (false)) b(s), (VALUES (true), (false)) d(c)
),
placed AS (
    SELECT DISTINCT by_month, by_state, by_category,
           CASE WHEN by_month THEN f.year_month END AS year_month,
           CASE WHEN by_state THEN cs.customer_state END AS customer_state,
           CASE WHEN by_category THEN pc.product_category END AS product_category,
           f.row_id, f.order_id, f.price, f.customer_id
    FROM completed f
    LEFT JOIN customer_states cs ON f.customer_id = cs.customer_id
    LEFT JOIN product_categories pc ON f.product_id = pc.product_id
    CROSS JOIN levels
),
money AS (
    SELECT by_month, by_state, by_category, year_month, customer_state, product_category,
           sum(price)::DECIMAL(38,2) AS completed_item_revenue, count(DISTINCT order_id) AS completed_orders
    FROM placed GROUP BY ALL
),
people AS (
    SELECT by_month, by_state, by_category, p.year_month, p.customer_state, p.product_category,
           count(DISTINCT d.customer_unique_id) AS completed_customers
    FROM placed p LEFT JOIN dim_customer d ON p.customer_id = d.customer_id GROUP BY ALL
)
SELECT m.*, p.completed_customers
FROM money m JOIN people p
  ON m.by_month = p.by_month AND m.by_state = p.by_state AND m.by_category = p.by_category
 AND m.year_month IS NOT DISTINCT FROM p.year_month
 AND m.customer_state IS NOT DISTINCT FROM p.customer_state
 AND m.product_category IS NOT DISTINCT FROM p.product_category
