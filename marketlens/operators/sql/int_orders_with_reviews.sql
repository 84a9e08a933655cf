-- int_orders_with_reviews
-- reads: stg_order_reviews
SELECT order_id,
       count(review_id) AS review_count,
       (CASE WHEN (count(review_score)) = 0 THEN NULL ELSE (sign(sum(review_score)::HUGEINT) * sign(count(review_score)) * ((2 * 100 * abs(sum(review_score)::HUGEINT) + abs(count(review_score))) // (2 * abs(count(review_score)))))::DOUBLE / 100 END) AS avg_review_score,
       min(review_score) AS min_review_score,
       max(review_score) AS max_review_score,
       min(review_creation_date) AS first_review_date,
       max(review_answer_timestamp) AS last_review_answer_timestamp
FROM stg_order_reviews GROUP BY order_id
