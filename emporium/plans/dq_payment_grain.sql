SELECT order_id, count(*)::BIGINT AS duplicate_count
FROM fact_order_payment
GROUP BY order_id
HAVING count(*) > 1
