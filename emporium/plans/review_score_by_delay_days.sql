SELECT days_vs_estimate, count(*)::BIGINT AS reviews, count(review_score)::BIGINT AS scored_reviews,
       CASE WHEN count(review_score) > 0 THEN sum(review_score)::DOUBLE / count(review_score) END AS average_review_score,
       CASE WHEN count(review_score) > 0
            THEN (count(*) FILTER (WHERE review_score IN (1, 2)))::DOUBLE / count(review_score) END AS low_score_share
FROM fact_reviews GROUP BY days_vs_estimate
