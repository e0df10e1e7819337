SELECT product_id, count(*)::BIGINT AS duplicate_count
FROM dim_product
GROUP BY product_id
HAVING count(*) > 1
