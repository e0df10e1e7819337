SELECT * FROM fact_reviews
