-- stream_review_scores_daily
-- reads: raw tables only
SELECT timezone('America/Sao_Paulo', review_creation_date)::DATE AS review_date, count(*) AS reviews,
       count(review_score) AS scored, (CASE WHEN (count(review_score)) = 0 THEN NULL ELSE (sign(sum(review_score)::HUGEINT) * sign(count(review_score)) * ((2 * 100 * abs(sum(review_score)::HUGEINT) + abs(count(review_score))) // (2 * abs(count(review_score)))))::DOUBLE / 100 END) AS avg_score,
       count(*) FILTER (WHERE review_score = 1) AS one_star
FROM order_reviews GROUP BY 1
