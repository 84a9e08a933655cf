-- fct_product_features
-- reads: dim_products, stg_order_items, fct_orders, fct_product_reviews
WITH sales AS (
  SELECT i.product_id, count(DISTINCT i.order_id) AS total_orders, count(*) AS total_items_sold,
         count(DISTINCT o.customer_id) AS unique_customers, count(DISTINCT i.seller_id) AS seller_count,
         sum(i.price)::DECIMAL(18,2) AS total_revenue,
         ((CASE WHEN (count(i.price) * 100) = 0 THEN NULL ELSE (sign(sum(round((i.price) * 100))::HUGEINT) * sign(count(i.price) * 100) * ((2 * 100 * abs(sum(round((i.price) * 100))::HUGEINT) + abs(count(i.price) * 100)) // (2 * abs(count(i.price) * 100))))::DOUBLE / 100 END))::DECIMAL(18,2) AS avg_selling_price,
         min(i.price) AS min_selling_price, max(i.price) AS max_selling_price,
         ((CASE WHEN (count(i.shipping_value) * 100) = 0 THEN NULL ELSE (sign(sum(round((i.shipping_value) * 100))::HUGEINT) * sign(count(i.shipping_value) * 100) * ((2 * 100 * abs(sum(round((i.shipping_value) * 100))::HUGEINT) + abs(count(i.shipping_value) * 100)) // (2 * abs(count(i.shipping_value) * 100))))::DOUBLE / 100 END))::DECIMAL(18,2) AS avg_shipping_value
  FROM stg_order_items i JOIN fct_orders o ON i.order_id = o.order_id
  WHERE (o.order_status IS NOT NULL AND o.order_status <> 'canceled')
  GROUP BY i.product_id
), reviews AS (
  SELECT product_id, sum(review_count) AS total_reviews,
         (CASE WHEN (count(avg_review_score) * 100) = 0 THEN NULL ELSE (sign(sum(round((avg_review_score) * 100))::HUGEINT) * sign(count(avg_review_score) * 100) * ((2 * 100 * abs(sum(round((avg_review_score) * 100))::HUGEINT) + abs(count(avg_review_score) * 100)) // (2 * abs(count(avg_review_score) * 100))))::DOUBLE / 100 END) AS avg_review_score,
         sum(positive_review_count) AS positive_review_count,
         sum(negative_review_count) AS negative_review_count,
         (CASE WHEN (count(positive_review_rate) * 10000) = 0 THEN NULL ELSE (sign(sum(round((positive_review_rate) * 10000))::HUGEINT) * sign(count(positive_review_rate) * 10000) * ((2 * 10000 * abs(sum(round((positive_review_rate) * 10000))::HUGEINT) + abs(count(positive_review_rate) * 10000)) // (2 * abs(count(positive_review_rate) * 10000))))::DOUBLE / 10000 END) AS avg_positive_review_rate
  FROM fct_product_reviews GROUP BY product_id
)
SELECT d.product_id, d.product_category_name_english, d.product_weight_g, d.product_length_cm,
       d.product_height_cm, d.product_width_cm, d.product_volume_cm3, d.product_name_length,
       d.product_description_length, d.product_photos_qty,
       s.total_orders, s.total_items_sold, s.unique_customers, s.seller_count, s.total_revenue,
       s.avg_selling_price, s.min_selling_price, s.max_selling_price, s.avg_shipping_value,
       coalesce(r.total_reviews, 0)::BIGINT AS total_reviews, r.avg_review_score,
       coalesce(r.positive_review_count, 0)::BIGINT AS positive_review_count,
       coalesce(r.negative_review_count, 0)::BIGINT AS negative_review_count,
       r.avg_positive_review_rate
FROM dim_products d
LEFT JOIN sales s ON d.product_id = s.product_id
LEFT JOIN reviews r ON d.product_id = r.product_id
