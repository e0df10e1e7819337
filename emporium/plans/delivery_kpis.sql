WITH a AS (
    SELECT nullif(count(DISTINCT order_id) FILTER (WHERE is_late_delivery IS NOT NULL), 0) AS delivered,
           nullif(count(DISTINCT order_id) FILTER (WHERE is_late_delivery = 1), 0) AS late,
           CASE WHEN count(total_delivery_days) > 0 THEN sum(total_delivery_days)::DOUBLE / count(total_delivery_days) END AS dd,
           CASE WHEN count(days_vs_estimate) > 0 THEN sum(days_vs_estimate)::DOUBLE / count(days_vs_estimate) END AS dve,
           CASE WHEN count(review_score) > 0 THEN sum(review_score)::DOUBLE / count(review_score) END AS score
    FROM fact_reviews
)
SELECT 1.0 - coalesce(CASE WHEN delivered <> 0 THEN late::DOUBLE / delivered END, 0.0) AS on_time_delivery_pct,
       dd AS average_delivery_days, dve AS average_days_vs_estimate, score AS average_review_score
FROM a
