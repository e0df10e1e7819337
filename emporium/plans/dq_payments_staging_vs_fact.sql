SELECT round(s.v, 2)::DECIMAL(38,2) AS staging_payment_value, round(t.v, 2)::DECIMAL(38,2) AS fact_payment_value,
       round(t.v - s.v, 2)::DECIMAL(38,2) AS difference
FROM (SELECT sum(total_payment_value)::DECIMAL(38,2) AS v FROM stg_order_payments) s, (SELECT sum(total_payment_value)::DECIMAL(38,2) AS v FROM fact_order_payment) t
