-- monthly_kpi_summary
-- reads: fct_orders
SELECT date_trunc('month', (order_purchase_timestamp)::DATE)::DATE AS order_month, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders,
       count(*) FILTER (WHERE is_delivered) AS delivered_orders,
       (sum(total_payment_value) FILTER (WHERE (order_status IS NOT NULL AND order_status <> 'canceled')))::DECIMAL(18,2) AS gmv,
       (CASE WHEN (count(is_late_delivery)) = 0 THEN NULL ELSE (sign(count(*) FILTER (WHERE is_late_delivery)) * sign(count(is_late_delivery)) * ((2 * 10000 * abs(count(*) FILTER (WHERE is_late_delivery)) + abs(count(is_late_delivery))) // (2 * abs(count(is_late_delivery)))))::DOUBLE / 10000 END) AS late_rate,
       (CASE WHEN (count(avg_review_score) * 100) = 0 THEN NULL ELSE (sign(sum(round((avg_review_score) * 100))::HUGEINT) * sign(count(avg_review_score) * 100) * ((2 * 100 * abs(sum(round((avg_review_score) * 100))::HUGEINT) + abs(count(avg_review_score) * 100)) // (2 * abs(count(avg_review_score) * 100))))::DOUBLE / 100 END) AS avg_review_score
FROM fct_orders GROUP BY 1
