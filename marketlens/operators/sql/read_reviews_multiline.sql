-- read_reviews_multiline
-- reads: raw tables only
SELECT * FROM order_reviews
