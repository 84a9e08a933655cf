-- customer_churn_snapshot
-- reads: stg_orders, stg_customers, stg_order_payments, stg_order_reviews
WITH o AS (
  SELECT c.customer_unique_id AS person, o.order_id, min(o.order_purchase_timestamp) AS t,
         count(*) FILTER (o.order_delivered_customer_date < TIMESTAMP '2023-03-01'
                          AND o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE) > 0 AS late
  FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id GROUP BY 1, 2
), past AS (
  SELECT person, count(*) AS order_count, date_diff('day', max(t)::DATE, DATE '2023-03-01') AS recency_days, count(*) FILTER (late) AS late
  FROM o WHERE t < TIMESTAMP '2023-03-01' GROUP BY person
), paid AS (
  SELECT o.person, sum(p.payment_value) AS total FROM o JOIN stg_order_payments p ON o.order_id = p.order_id
  WHERE o.t < TIMESTAMP '2023-03-01' GROUP BY 1
), scored AS (
  SELECT o.person, sum(r.review_score) AS s, count(r.review_score) AS n FROM o JOIN stg_order_reviews r ON o.order_id = r.order_id
  WHERE o.t < TIMESTAMP '2023-03-01' AND r.review_answer_timestamp < TIMESTAMP '2023-03-01' GROUP BY 1
), again AS (
  SELECT DISTINCT person FROM o WHERE t >= TIMESTAMP '2023-03-01' AND t < TIMESTAMP '2023-03-01' + INTERVAL 180 DAY
)
SELECT past.person AS customer_id, order_count, recency_days, total::DECIMAL(18,2) AS total_spend, late AS late_delivery_count,
       (CASE WHEN (n) = 0 THEN NULL ELSE ((2 * 100 * (s) + (n)) // (2 * (n)))::DOUBLE / 100 END) AS avg_review_score, again.person IS NOT NULL AS bought_again
FROM past LEFT JOIN paid USING (person) LEFT JOIN scored USING (person) LEFT JOIN again USING (person)
