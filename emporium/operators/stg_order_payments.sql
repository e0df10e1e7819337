SELECT * FROM stg_order_payments
