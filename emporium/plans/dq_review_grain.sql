SELECT order_id, review_id, count(*)::BIGINT AS duplicate_count
FROM fact_reviews
GROUP BY order_id, review_id
HAVING count(*) > 1
