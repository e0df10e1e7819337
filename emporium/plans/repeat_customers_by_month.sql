WITH srows AS (SELECT *, strftime(purchase_date, '%Y-%m') AS year_month FROM fact_sales),
prows AS (SELECT *, strftime(purchase_date, '%Y-%m') AS year_month FROM sales_people),
rev AS (
    SELECT year_month, sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS revenue
    FROM srows GROUP BY year_month
),
ppl AS (
    SELECT year_month,
           nullif(count(DISTINCT person) FILTER (WHERE order_status_group = 'Completed')
                  + max(CASE WHEN order_status_group = 'Completed' AND person IS NULL THEN 1 ELSE 0 END), 0) AS people
    FROM prows GROUP BY year_month
),
rep AS (
    SELECT year_month, count(*) AS repeaters FROM (
        SELECT year_month, person FROM prows WHERE order_status_group = 'Completed'
        GROUP BY year_month, person HAVING count(DISTINCT order_id) > 1)
    GROUP BY year_month
),
j AS (
    SELECT rev.year_month, rev.revenue, ppl.people, rep.repeaters
    FROM rev
    LEFT JOIN ppl ON rev.year_month IS NOT DISTINCT FROM ppl.year_month
    LEFT JOIN rep ON rev.year_month IS NOT DISTINCT FROM rep.year_month
)
SELECT year_month, people::BIGINT AS completed_unique_customers, repeaters::BIGINT AS repeat_customers,
       CASE WHEN people <> 0 THEN repeaters::DOUBLE / people END AS repeat_customer_rate,
       CASE WHEN people <> 0 THEN revenue::DOUBLE / people END AS revenue_per_customer
FROM j
WHERE people IS NOT NULL OR repeaters IS NOT NULL
