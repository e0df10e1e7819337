SELECT * FROM latest_review_per_order
