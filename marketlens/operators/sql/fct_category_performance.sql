-- fct_category_performance
-- reads: stg_order_items, fct_orders, dim_products
SELECT p.product_category_name_english,
       date_trunc('month', (o.order_purchase_timestamp)::DATE)::DATE AS order_month, year(o.order_purchase_timestamp)::BIGINT AS order_year,
       count(DISTINCT i.order_id) AS order_count, count(*) AS item_count,
       count(DISTINCT i.seller_id) AS seller_count, count(DISTINCT o.customer_id) AS customer_count,
       
       sum(i.price)::DECIMAL(18,2) AS total_revenue,
       ((CASE WHEN (count(i.price) * 100) = 0 THEN NULL ELSE (sign(sum(round((i.price) * 100))::HUGEINT) * sign(count(i.price) * 100) * ((2 * 100 * abs(sum(round((i.price) * 100))::HUGEINT) + abs(count(i.price) * 100)) // (2 * abs(count(i.price) * 100))))::DOUBLE / 100 END))::DECIMAL(18,2) AS avg_item_price,
       sum(i.shipping_value)::DECIMAL(18,2) AS total_shipping_value,
       (CASE WHEN (count(o.actual_delivery_days)) = 0 THEN NULL ELSE (sign(sum(o.actual_delivery_days)::HUGEINT) * sign(count(o.actual_delivery_days)) * ((2 * 100 * abs(sum(o.actual_delivery_days)::HUGEINT) + abs(count(o.actual_delivery_days))) // (2 * abs(count(o.actual_delivery_days)))))::DOUBLE / 100 END) AS avg_delivery_days,
       (CASE WHEN (count(o.delivery_delay_days)) = 0 THEN NULL ELSE (sign(sum(o.delivery_delay_days)::HUGEINT) * sign(count(o.delivery_delay_days)) * ((2 * 100 * abs(sum(o.delivery_delay_days)::HUGEINT) + abs(count(o.delivery_delay_days))) // (2 * abs(count(o.delivery_delay_days)))))::DOUBLE / 100 END) AS avg_delay_days,
       count(*) FILTER (WHERE o.is_late_delivery) AS late_delivery_count,
       (CASE WHEN (count(DISTINCT i.order_id)) = 0 THEN NULL ELSE (sign(count(*) FILTER (WHERE o.is_late_delivery)) * sign(count(DISTINCT i.order_id)) * ((2 * 10000 * abs(count(*) FILTER (WHERE o.is_late_delivery)) + abs(count(DISTINCT i.order_id))) // (2 * abs(count(DISTINCT i.order_id)))))::DOUBLE / 10000 END) AS late_delivery_rate,
       (CASE WHEN (count(o.avg_review_score) * 100) = 0 THEN NULL ELSE (sign(sum(round((o.avg_review_score) * 100))::HUGEINT) * sign(count(o.avg_review_score) * 100) * ((2 * 100 * abs(sum(round((o.avg_review_score) * 100))::HUGEINT) + abs(count(o.avg_review_score) * 100)) // (2 * abs(count(o.avg_review_score) * 100))))::DOUBLE / 100 END) AS avg_review_score
FROM stg_order_items i
JOIN fct_orders o ON i.order_id = o.order_id
JOIN dim_products p ON i.product_id = p.product_id
WHERE (o.order_status IS NOT NULL AND o.order_status <> 'canceled')
GROUP BY ALL
