SELECT count(DISTINCT order_id)::BIGINT AS completed_orders FROM fact_sales WHERE order_status_group = 'Completed'
