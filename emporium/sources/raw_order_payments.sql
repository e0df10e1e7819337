SELECT * FROM order_payments
