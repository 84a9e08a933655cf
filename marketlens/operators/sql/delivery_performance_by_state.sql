-- delivery_performance_by_state
-- reads: fct_deliveries
SELECT customer_state, count(*) AS delivered_orders,
       count(actual_delivery_days) AS with_delivery_date,
       (CASE WHEN (count(actual_delivery_days)) = 0 THEN NULL ELSE (sign(sum(actual_delivery_days)::HUGEINT) * sign(count(actual_delivery_days)) * ((2 * 100 * abs(sum(actual_delivery_days)::HUGEINT) + abs(count(actual_delivery_days))) // (2 * abs(count(actual_delivery_days)))))::DOUBLE / 100 END) AS avg_delivery_days,
       (CASE WHEN (count(delivery_delay_days)) = 0 THEN NULL ELSE (sign(sum(delivery_delay_days)::HUGEINT) * sign(count(delivery_delay_days)) * ((2 * 100 * abs(sum(delivery_delay_days)::HUGEINT) + abs(count(delivery_delay_days))) // (2 * abs(count(delivery_delay_days)))))::DOUBLE / 100 END) AS avg_delay_days,
       count(*) FILTER (WHERE is_late_delivery) AS late_orders,
       (CASE WHEN (count(actual_delivery_days)) = 0 THEN NULL ELSE (sign(count(*) FILTER (WHERE is_late_delivery)) * sign(count(actual_delivery_days)) * ((2 * 10000 * abs(count(*) FILTER (WHERE is_late_delivery)) + abs(count(actual_delivery_days))) // (2 * abs(count(actual_delivery_days)))))::DOUBLE / 10000 END) AS late_rate
FROM fct_deliveries WHERE is_delivered GROUP BY customer_state
