SELECT order_id, order_item_id, count(*)::BIGINT AS duplicate_count
FROM fact_sales
GROUP BY order_id, order_item_id
HAVING count(*) > 1
