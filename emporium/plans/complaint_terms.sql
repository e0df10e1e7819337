WITH used AS (
    SELECT review_score IN (1, 2) AS low,
           list_distinct(regexp_extract_all(nfc_normalize(lower(review_comment_message)), '\p{L}[\p{L}\p{M}]*')) AS terms
    FROM order_reviews
    WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL
),
found AS (SELECT low, unnest(terms) AS term FROM used)
SELECT term, count(*) AS reviews, count(*) FILTER (WHERE low) AS low_score_reviews,
       avg(low::INTEGER) AS low_score_share,
       avg(low::INTEGER) / nullif((SELECT avg(low::INTEGER) FROM used), 0) AS lift
FROM found GROUP BY term
