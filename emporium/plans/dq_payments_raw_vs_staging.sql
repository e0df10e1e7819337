SELECT round(s.v, 2)::DECIMAL(38,2) AS raw_payment_value, round(t.v, 2)::DECIMAL(38,2) AS staging_payment_value,
       round(t.v - s.v, 2)::DECIMAL(38,2) AS difference
FROM (SELECT sum(payment_value)::DECIMAL(38,2) AS v FROM order_payments) s, (SELECT sum(total_payment_value)::DECIMAL(38,2) AS v FROM stg_order_payments) t
