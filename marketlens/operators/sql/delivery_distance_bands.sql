-- delivery_distance_bands
-- reads: order_seller_distance, fct_orders
SELECT (floor(d.distance_km / 250) * 250)::BIGINT AS distance_band_km, count(*) AS pairs,
       count(DISTINCT d.order_id) AS orders,
       (CASE WHEN (count(o.actual_delivery_days)) = 0 THEN NULL ELSE (sign(sum(o.actual_delivery_days)::HUGEINT) * sign(count(o.actual_delivery_days)) * ((2 * 100 * abs(sum(o.actual_delivery_days)::HUGEINT) + abs(count(o.actual_delivery_days))) // (2 * abs(count(o.actual_delivery_days)))))::DOUBLE / 100 END) AS avg_delivery_days,
       (CASE WHEN (count(o.is_late_delivery)) = 0 THEN NULL ELSE (sign(count(*) FILTER (WHERE o.is_late_delivery)) * sign(count(o.is_late_delivery)) * ((2 * 10000 * abs(count(*) FILTER (WHERE o.is_late_delivery)) + abs(count(o.is_late_delivery))) // (2 * abs(count(o.is_late_delivery)))))::DOUBLE / 10000 END) AS late_rate
FROM order_seller_distance d JOIN (
  SELECT order_id, max(actual_delivery_days) AS actual_delivery_days, bool_or(is_late_delivery) AS is_late_delivery
  FROM fct_orders WHERE is_delivered GROUP BY order_id
) o ON d.order_id = o.order_id
GROUP BY 1
