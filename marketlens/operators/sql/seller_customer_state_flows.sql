-- seller_customer_state_flows
-- reads: stg_order_items, fct_orders, stg_sellers
SELECT s.seller_state, o.customer_state, count(*) AS items,
       count(DISTINCT i.order_id) AS orders,
       (CASE WHEN (count(o.actual_delivery_days)) = 0 THEN NULL ELSE (sign(sum(o.actual_delivery_days)::HUGEINT) * sign(count(o.actual_delivery_days)) * ((2 * 100 * abs(sum(o.actual_delivery_days)::HUGEINT) + abs(count(o.actual_delivery_days))) // (2 * abs(count(o.actual_delivery_days)))))::DOUBLE / 100 END) AS avg_delivery_days,
       count(*) FILTER (WHERE o.is_late_delivery) AS late_items,
       (CASE WHEN (count(o.is_late_delivery)) = 0 THEN NULL ELSE (sign(count(*) FILTER (WHERE o.is_late_delivery)) * sign(count(o.is_late_delivery)) * ((2 * 10000 * abs(count(*) FILTER (WHERE o.is_late_delivery)) + abs(count(o.is_late_delivery))) // (2 * abs(count(o.is_late_delivery)))))::DOUBLE / 10000 END) AS late_rate
FROM stg_order_items i
JOIN fct_orders o ON i.order_id = o.order_id
JOIN stg_sellers s ON i.seller_id = s.seller_id
GROUP BY ALL
