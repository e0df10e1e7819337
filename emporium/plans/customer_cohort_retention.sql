WITH active AS (
    SELECT DISTINCT person, year(purchase_date) * 12 + month(purchase_date) - 1 AS m,
           strftime(purchase_date, '%Y-%m') AS month_label
    FROM sales_people
    WHERE order_status_group = 'Completed' AND purchase_date IS NOT NULL AND person IS NOT NULL
),
cohorts AS (SELECT person, min(m) AS cohort_m, min(month_label) AS cohort_month FROM active GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, (a.m - c.cohort_m)::INTEGER AS months_since, count(*)::BIGINT AS active_customers,
       s.cohort_size::BIGINT AS cohort_size, count(*)::DOUBLE / s.cohort_size AS retention_rate
FROM active a JOIN cohorts c ON a.person = c.person JOIN sizes s ON c.cohort_month = s.cohort_month
GROUP BY c.cohort_month, a.m - c.cohort_m, s.cohort_size
