WITH sales AS (
    SELECT DISTINCT order_id, seller_id FROM order_items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL
),
answered AS (
    SELECT DISTINCT review_id, order_id, review_score, review_answer_timestamp AS answered_at
    FROM order_reviews
    WHERE order_id IS NOT NULL AND review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL
),
purchases AS (
    SELECT order_id, min(order_purchase_timestamp) AS purchased_at
    FROM shop_orders GROUP BY order_id HAVING min(order_purchase_timestamp) IS NOT NULL
),
scores AS (
    SELECT seller_id, review_score, answered_at FROM sales JOIN answered USING (order_id)
)
SELECT s.order_id, s.seller_id, p.purchased_at,
       count(r.review_score) AS known_reviews,
       avg(r.review_score) AS average_score,
       (max((r.answered_at, -r.review_score)) FILTER (r.review_score IS NOT NULL))[2] * -1 AS last_score
FROM sales s
JOIN purchases p USING (order_id)
LEFT JOIN scores r ON r.seller_id = s.seller_id AND r.answered_at < p.purchased_at
GROUP BY s.order_id, s.seller_id, p.purchased_at
