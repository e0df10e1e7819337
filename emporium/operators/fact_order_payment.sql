SELECT * FROM fact_order_payment
