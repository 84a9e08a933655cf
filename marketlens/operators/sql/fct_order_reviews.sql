-- fct_order_reviews
-- reads: stg_order_reviews, fct_orders
SELECT date_trunc('month', (o.order_purchase_timestamp)::DATE)::DATE AS order_month, year(o.order_purchase_timestamp)::BIGINT AS order_year, o.customer_state,
       
       count(r.review_id) AS review_count,
       (CASE WHEN (count(r.review_score)) = 0 THEN NULL ELSE (sign(sum(r.review_score)::HUGEINT) * sign(count(r.review_score)) * ((2 * 100 * abs(sum(r.review_score)::HUGEINT) + abs(count(r.review_score))) // (2 * abs(count(r.review_score)))))::DOUBLE / 100 END) AS avg_review_score,
       count(*) FILTER (WHERE r.review_score = 5) AS five_star_count,
       count(*) FILTER (WHERE r.review_score = 4) AS four_star_count,
       count(*) FILTER (WHERE r.review_score = 3) AS three_star_count,
       count(*) FILTER (WHERE r.review_score = 2) AS two_star_count,
       count(*) FILTER (WHERE r.review_score = 1) AS one_star_count,
       count(*) FILTER (WHERE r.review_score >= 4) AS positive_review_count,
       count(*) FILTER (WHERE r.review_score <= 2) AS negative_review_count,
       (CASE WHEN (count(r.review_id)) = 0 THEN NULL ELSE (sign(count(*) FILTER (WHERE r.review_score >= 4)) * sign(count(r.review_id)) * ((2 * 10000 * abs(count(*) FILTER (WHERE r.review_score >= 4)) + abs(count(r.review_id))) // (2 * abs(count(r.review_id)))))::DOUBLE / 10000 END) AS positive_review_rate
FROM stg_order_reviews r JOIN fct_orders o ON r.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY ALL
