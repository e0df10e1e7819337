SELECT count(DISTINCT order_id)::BIGINT AS completed_payment_orders FROM fact_order_payment WHERE order_status_group = 'Completed'
