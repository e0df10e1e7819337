SELECT customer_id, count(*)::BIGINT AS duplicate_count
FROM dim_customer
GROUP BY customer_id
HAVING count(*) > 1
