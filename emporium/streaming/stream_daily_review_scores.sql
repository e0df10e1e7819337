SELECT review_creation_date, count(*)::BIGINT AS reviews, count(review_score)::BIGINT AS scored_reviews,
       CASE WHEN count(review_score) > 0 THEN sum(review_score)::DOUBLE / count(review_score) END AS average_score
FROM order_reviews
GROUP BY review_creation_date
