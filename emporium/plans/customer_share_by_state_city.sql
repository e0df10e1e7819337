WITH places AS (SELECT DISTINCT customer_id, customer_state, customer_city FROM dim_customer),
rows AS (
    SELECT p.person, p.order_status_group, d.customer_state, d.customer_city
    FROM sales_people p LEFT JOIN places d ON p.customer_id = d.customer_id
),
g AS (
    SELECT customer_state, customer_city,
           nullif(count(DISTINCT person) FILTER (WHERE order_status_group = 'Completed')
                  + max(CASE WHEN order_status_group = 'Completed' AND person IS NULL THEN 1 ELSE 0 END), 0) AS people
    FROM rows GROUP BY customer_state, customer_city
),
c AS (
    SELECT customer_city,
           nullif(count(DISTINCT person) FILTER (WHERE order_status_group = 'Completed')
                  + max(CASE WHEN order_status_group = 'Completed' AND person IS NULL THEN 1 ELSE 0 END), 0) AS city_people
    FROM rows GROUP BY customer_city
)
SELECT g.customer_state, g.customer_city, people::BIGINT AS completed_unique_customers,
       CASE WHEN city_people <> 0 THEN people::DOUBLE / city_people END AS customer_contribution_pct
FROM g LEFT JOIN c ON g.customer_city IS NOT DISTINCT FROM c.customer_city
WHERE people IS NOT NULL OR (CASE WHEN city_people <> 0 THEN people::DOUBLE / city_people END) IS NOT NULL
