-- int_customers_with_orders
-- reads: int_orders_enriched, stg_order_reviews
SELECT o.customer_id, o.customer_city, o.customer_state, o.customer_zip_code_prefix,
       
       count(o.order_id) AS order_count,
       min(o.order_purchase_timestamp) AS first_order_date,
       max(o.order_purchase_timestamp) AS last_order_date,
       sum(o.total_payment_value)::DECIMAL(18,2) AS total_spend,
       avg(o.total_payment_value)::DOUBLE AS avg_order_value,
       sum(o.item_count)::BIGINT AS total_items_purchased,
       (CASE WHEN (count(r.review_score)) = 0 THEN NULL ELSE (sign(sum(r.review_score)::HUGEINT) * sign(count(r.review_score)) * ((2 * 100 * abs(sum(r.review_score)::HUGEINT) + abs(count(r.review_score))) // (2 * abs(count(r.review_score)))))::DOUBLE / 100 END) AS avg_review_score,
       count(o.order_id) > 1 AS is_repeat_customer
FROM int_orders_enriched o
LEFT JOIN stg_order_reviews r ON o.order_id = r.order_id
GROUP BY o.customer_id, o.customer_city, o.customer_state, o.customer_zip_code_prefix
