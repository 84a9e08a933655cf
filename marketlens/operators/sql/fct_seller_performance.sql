-- fct_seller_performance
-- reads: stg_order_items, fct_orders, stg_sellers
SELECT i.seller_id, s.seller_city, s.seller_state,
       date_trunc('month', (o.order_purchase_timestamp)::DATE)::DATE AS order_month, year(o.order_purchase_timestamp)::BIGINT AS order_year,
       count(DISTINCT i.order_id) AS order_count, count(*) AS item_count,
       
       sum(i.price)::DECIMAL(18,2) AS total_revenue,
       ((CASE WHEN (count(i.price) * 100) = 0 THEN NULL ELSE (sign(sum(round((i.price) * 100))::HUGEINT) * sign(count(i.price) * 100) * ((2 * 100 * abs(sum(round((i.price) * 100))::HUGEINT) + abs(count(i.price) * 100)) // (2 * abs(count(i.price) * 100))))::DOUBLE / 100 END))::DECIMAL(18,2) AS avg_item_price,
       sum(i.shipping_value)::DECIMAL(18,2) AS total_shipping_value,
       (CASE WHEN (count(CASE WHEN o.seller_count = 1 THEN o.actual_delivery_days END)) = 0 THEN NULL ELSE (sign(sum(CASE WHEN o.seller_count = 1 THEN o.actual_delivery_days END)::HUGEINT) * sign(count(CASE WHEN o.seller_count = 1 THEN o.actual_delivery_days END)) * ((2 * 100 * abs(sum(CASE WHEN o.seller_count = 1 THEN o.actual_delivery_days END)::HUGEINT) + abs(count(CASE WHEN o.seller_count = 1 THEN o.actual_delivery_days END))) // (2 * abs(count(CASE WHEN o.seller_count = 1 THEN o.actual_delivery_days END)))))::DOUBLE / 100 END) AS avg_delivery_days,
       (CASE WHEN (count(CASE WHEN o.seller_count = 1 THEN o.delivery_delay_days END)) = 0 THEN NULL ELSE (sign(sum(CASE WHEN o.seller_count = 1 THEN o.delivery_delay_days END)::HUGEINT) * sign(count(CASE WHEN o.seller_count = 1 THEN o.delivery_delay_days END)) * ((2 * 100 * abs(sum(CASE WHEN o.seller_count = 1 THEN o.delivery_delay_days END)::HUGEINT) + abs(count(CASE WHEN o.seller_count = 1 THEN o.delivery_delay_days END))) // (2 * abs(count(CASE WHEN o.seller_count = 1 THEN o.delivery_delay_days END)))))::DOUBLE / 100 END) AS avg_delay_days,
       count(*) FILTER (WHERE o.seller_count = 1 AND o.is_late_delivery) AS late_delivery_count,
       (CASE WHEN (count(*) FILTER (WHERE o.seller_count = 1)) = 0 THEN NULL ELSE (sign(count(*) FILTER (WHERE o.seller_count = 1 AND o.is_late_delivery)) * sign(count(*) FILTER (WHERE o.seller_count = 1)) * ((2 * 10000 * abs(count(*) FILTER (WHERE o.seller_count = 1 AND o.is_late_delivery)) + abs(count(*) FILTER (WHERE o.seller_count = 1))) // (2 * abs(count(*) FILTER (WHERE o.seller_count = 1)))))::DOUBLE / 10000 END) AS late_delivery_rate,
       (CASE WHEN (count(CASE WHEN o.seller_count = 1 THEN o.avg_review_score END) * 100) = 0 THEN NULL ELSE (sign(sum(round((CASE WHEN o.seller_count = 1 THEN o.avg_review_score END) * 100))::HUGEINT) * sign(count(CASE WHEN o.seller_count = 1 THEN o.avg_review_score END) * 100) * ((2 * 100 * abs(sum(round((CASE WHEN o.seller_count = 1 THEN o.avg_review_score END) * 100))::HUGEINT) + abs(count(CASE WHEN o.seller_count = 1 THEN o.avg_review_score END) * 100)) // (2 * abs(count(CASE WHEN o.seller_count = 1 THEN o.avg_review_score END) * 100))))::DOUBLE / 100 END) AS avg_review_score,
       count(*) FILTER (WHERE o.seller_count = 1 AND o.avg_review_score >= 4) AS positive_review_count,
       count(*) FILTER (WHERE o.seller_count = 1 AND o.avg_review_score <= 2) AS negative_review_count
FROM stg_order_items i
JOIN fct_orders o ON i.order_id = o.order_id
JOIN stg_sellers s ON i.seller_id = s.seller_id
WHERE (o.order_status IS NOT NULL AND o.order_status <> 'canceled')
GROUP BY ALL
