WITH rows AS (
    SELECT s.customer_state, f.review_score,
           f.review_creation_date IS NOT NULL AND f.review_answer_timestamp IS NOT NULL AS answered,
           (f.review_answer_timestamp::DATE - f.review_creation_date) AS days
    FROM fact_reviews f LEFT JOIN customer_states s ON f.customer_id = s.customer_id
)
SELECT customer_state, review_score, count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE answered)::BIGINT AS answered_reviews,
       CASE WHEN count(*) FILTER (WHERE answered) > 0
            THEN (sum(days) FILTER (WHERE answered))::DOUBLE / count(*) FILTER (WHERE answered) END
           AS average_response_days
FROM rows GROUP BY customer_state, review_score
