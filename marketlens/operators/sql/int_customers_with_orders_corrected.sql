-- int_customers_with_orders_corrected
-- reads: int_orders_enriched, stg_order_reviews
WITH per_order AS (
  SELECT order_id, sum(review_score) AS score_sum, count(review_score) AS score_count
  FROM stg_order_reviews GROUP BY order_id
), person_reviews AS (
  SELECT d.customer_id, sum(p.score_sum) AS score_sum, sum(p.score_count) AS score_count
  FROM (SELECT DISTINCT customer_id, order_id FROM int_orders_enriched) d
  JOIN per_order p ON d.order_id = p.order_id
  GROUP BY d.customer_id
), totals AS (
  SELECT o.customer_id,
         arg_max(struct_pack(c := o.customer_city, s := o.customer_state, z := o.customer_zip_code_prefix),
                 struct_pack(t := o.order_purchase_timestamp, i := o.order_id, c := o.customer_city,
                             s := o.customer_state, z := o.customer_zip_code_prefix)) AS address,
         
       count(o.order_id) AS order_count,
       min(o.order_purchase_timestamp) AS first_order_date,
       max(o.order_purchase_timestamp) AS last_order_date,
       sum(o.total_payment_value)::DECIMAL(18,2) AS total_spend,
       avg(o.total_payment_value)::DOUBLE AS avg_order_value,
       sum(o.item_count)::BIGINT AS total_items_purchased
  FROM int_orders_enriched o GROUP BY o.customer_id
)
SELECT t.customer_id, t.address.c AS customer_city, t.address.s AS customer_state,
       t.address.z AS customer_zip_code_prefix,
       t.order_count, t.first_order_date, t.last_order_date, t.total_spend, t.avg_order_value,
       t.total_items_purchased,
       (CASE WHEN (coalesce(r.score_count, 0)) = 0 THEN NULL ELSE (sign(r.score_sum::HUGEINT) * sign(coalesce(r.score_count, 0)) * ((2 * 100 * abs(r.score_sum::HUGEINT) + abs(coalesce(r.score_count, 0))) // (2 * abs(coalesce(r.score_count, 0)))))::DOUBLE / 100 END) AS avg_review_score,
       t.order_count > 1 AS is_repeat_customer
FROM totals t LEFT JOIN person_reviews r ON t.customer_id IS NOT DISTINCT FROM r.customer_id
