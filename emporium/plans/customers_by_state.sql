WITH srows AS (SELECT f.*, s.customer_state FROM fact_sales f LEFT JOIN customer_states s ON f.customer_id = s.customer_id),
prows AS (SELECT p.*, s.customer_state FROM sales_people p LEFT JOIN customer_states s ON p.customer_id = s.customer_id),
rev AS (
    SELECT customer_state, sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS revenue
    FROM srows GROUP BY customer_state
),
ppl AS (
    SELECT customer_state,
           nullif(count(DISTINCT person) FILTER (WHERE order_status_group = 'Completed')
                  + max(CASE WHEN order_status_group = 'Completed' AND person IS NULL THEN 1 ELSE 0 END), 0) AS people
    FROM prows GROUP BY customer_state
),
rep AS (
    SELECT customer_state, count(*) AS repeaters FROM (
        SELECT customer_state, person FROM prows WHERE order_status_group = 'Completed'
        GROUP BY customer_state, person HAVING count(DISTINCT order_id) > 1)
    GROUP BY customer_state
),
tot AS (
    SELECT nullif(count(DISTINCT person) + max(CASE WHEN person IS NULL THEN 1 ELSE 0 END), 0) AS all_people
    FROM sales_people WHERE order_status_group = 'Completed'
),
j AS (
    SELECT rev.customer_state, rev.revenue, ppl.people, rep.repeaters, tot.all_people
    FROM rev
    LEFT JOIN ppl ON rev.customer_state IS NOT DISTINCT FROM ppl.customer_state
    LEFT JOIN rep ON rev.customer_state IS NOT DISTINCT FROM rep.customer_state
    CROSS JOIN tot
)
SELECT customer_state, people::BIGINT AS completed_unique_customers, repeaters::BIGINT AS repeat_customers,
       CASE WHEN people <> 0 THEN repeaters::DOUBLE / people END AS repeat_customer_rate,
       CASE WHEN people <> 0 THEN revenue::DOUBLE / people END AS revenue_per_customer,
       CASE WHEN all_people <> 0 THEN people::DOUBLE / all_people END AS customer_contribution_pct
FROM j
WHERE people IS NOT NULL OR repeaters IS NOT NULL
