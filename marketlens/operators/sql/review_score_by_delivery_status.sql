-- review_score_by_delivery_status
-- reads: stg_order_reviews, fct_orders
SELECT o.delivery_status, count(*) AS reviews,
       (CASE WHEN (count(r.review_score)) = 0 THEN NULL ELSE (sign(sum(r.review_score)::HUGEINT) * sign(count(r.review_score)) * ((2 * 100 * abs(sum(r.review_score)::HUGEINT) + abs(count(r.review_score))) // (2 * abs(count(r.review_score)))))::DOUBLE / 100 END) AS avg_review_score,
       (CASE WHEN (count(r.review_score)) = 0 THEN NULL ELSE (sign(count(*) FILTER (WHERE r.review_score = 1)) * sign(count(r.review_score)) * ((2 * 10000 * abs(count(*) FILTER (WHERE r.review_score = 1)) + abs(count(r.review_score))) // (2 * abs(count(r.review_score)))))::DOUBLE / 10000 END) AS one_star_share
FROM stg_order_reviews r JOIN fct_orders o ON r.order_id = o.order_id
GROUP BY o.delivery_status
