WITH people AS (
    SELECT person AS customer_unique_id, max(purchase_date) AS last_purchase_date,
           count(DISTINCT order_id) AS completed_orders, sum(price)::DECIMAL(38,2) AS completed_item_revenue
    FROM sales_people
    WHERE order_status_group = 'Completed' AND person IS NOT NULL
    GROUP BY person
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase_date NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY completed_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY completed_item_revenue NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM people
