WITH p AS (
    SELECT nullif(count(DISTINCT person) + max(CASE WHEN person IS NULL THEN 1 ELSE 0 END), 0) AS people
    FROM sales_people WHERE order_status_group = 'Completed'
),
r AS (
    SELECT nullif(count(*), 0) AS repeaters FROM (
        SELECT person FROM sales_people WHERE order_status_group = 'Completed'
        GROUP BY person HAVING count(DISTINCT order_id) > 1)
),
s AS (SELECT sum(price) FILTER (WHERE order_status_group = 'Completed')::DECIMAL(38,2) AS revenue FROM fact_sales)
SELECT people::BIGINT AS completed_unique_customers, repeaters::BIGINT AS repeat_customers,
       CASE WHEN people <> 0 THEN repeaters::DOUBLE / people END AS repeat_customer_rate,
       CASE WHEN people <> 0 THEN revenue::DOUBLE / people END AS revenue_per_customer
FROM p, r, s
