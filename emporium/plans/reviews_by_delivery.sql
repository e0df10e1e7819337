WITH a AS (
    SELECT delivery_performance, nullif(count(DISTINCT order_id), 0) AS reviewed,
           CASE WHEN count(review_score) > 0 THEN sum(review_score)::DOUBLE / count(review_score) END AS score
    FROM fact_reviews GROUP BY delivery_performance
)
SELECT delivery_performance, reviewed::BIGINT AS reviewed_orders, score AS average_review_score
FROM a WHERE reviewed IS NOT NULL OR score IS NOT NULL
