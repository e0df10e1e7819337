SELECT order_status, order_status_group, count(*)::BIGINT AS order_count
FROM stg_orders
GROUP BY order_status, order_status_group
ORDER BY order_status_group ASC NULLS LAST, order_status ASC NULLS LAST
