WITH rows AS (
    SELECT s.customer_state, strftime(f.purchase_date, '%Y-%m') AS year_month, f.freight_value, f.gross_item_value
    FROM fact_sales f LEFT JOIN customer_states s ON f.customer_id = s.customer_id
)
SELECT customer_state, year_month, count(*)::BIGINT AS items,
       sum(freight_value)::DECIMAL(38,2) AS freight_value,
       sum(gross_item_value)::DECIMAL(38,2) AS gross_item_value,
       CASE WHEN sum(gross_item_value) <> 0 THEN sum(freight_value)::DOUBLE / sum(gross_item_value)::DOUBLE END
           AS freight_share
FROM rows GROUP BY customer_state, year_month
