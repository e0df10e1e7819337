WITH sellers AS (
    SELECT strftime(purchase_date, '%Y-%m') AS year_month, seller_id
    FROM fact_sales WHERE order_status_group = 'Completed'
    GROUP BY ALL HAVING sum(price) > 500
)
SELECT year_month, count(*) AS qualifying_entities FROM sellers GROUP BY year_month
