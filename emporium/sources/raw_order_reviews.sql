SELECT * FROM order_reviews
