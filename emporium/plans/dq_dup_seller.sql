SELECT seller_id, count(*)::BIGINT AS duplicate_count
FROM dim_seller
GROUP BY seller_id
HAVING count(*) > 1
