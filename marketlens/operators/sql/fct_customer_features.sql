-- fct_customer_features
-- reads: fct_customer_orders, dim_customers, fct_orders
WITH behaviour AS (
  SELECT customer_id,
         count(*) FILTER (WHERE has_credit_card) AS credit_card_order_count,
         count(*) FILTER (WHERE has_boleto) AS boleto_order_count,
         count(*) FILTER (WHERE has_voucher) AS voucher_order_count,
         (CASE WHEN (count(max_payment_installments)) = 0 THEN NULL ELSE (sign(sum(max_payment_installments)::HUGEINT) * sign(count(max_payment_installments)) * ((2 * 100 * abs(sum(max_payment_installments)::HUGEINT) + abs(count(max_payment_installments))) // (2 * abs(count(max_payment_installments)))))::DOUBLE / 100 END) AS avg_payment_installments,
         (CASE WHEN (count(actual_delivery_days)) = 0 THEN NULL ELSE (sign(sum(actual_delivery_days)::HUGEINT) * sign(count(actual_delivery_days)) * ((2 * 100 * abs(sum(actual_delivery_days)::HUGEINT) + abs(count(actual_delivery_days))) // (2 * abs(count(actual_delivery_days)))))::DOUBLE / 100 END) AS avg_actual_delivery_days,
         (CASE WHEN (count(delivery_delay_days)) = 0 THEN NULL ELSE (sign(sum(delivery_delay_days)::HUGEINT) * sign(count(delivery_delay_days)) * ((2 * 100 * abs(sum(delivery_delay_days)::HUGEINT) + abs(count(delivery_delay_days))) // (2 * abs(count(delivery_delay_days)))))::DOUBLE / 100 END) AS avg_delivery_delay_days,
         count(*) FILTER (WHERE is_late_delivery) AS late_delivery_count,
         (CASE WHEN (count(*)) = 0 THEN NULL ELSE (sign(count(*) FILTER (WHERE is_late_delivery)) * sign(count(*)) * ((2 * 10000 * abs(count(*) FILTER (WHERE is_late_delivery)) + abs(count(*))) // (2 * abs(count(*)))))::DOUBLE / 10000 END) AS late_delivery_rate
  FROM fct_orders GROUP BY customer_id
)
SELECT c.customer_id, d.customer_state, d.customer_segment, c.recency_days,
       date_diff('day', (c.first_order_date)::DATE, (c.last_order_date)::DATE)::BIGINT AS customer_lifespan_days,
       c.first_order_date AS meta_first_order_date, c.last_order_date AS meta_last_order_date,
       c.order_count, c.total_items_purchased,
       (CASE WHEN (c.order_count) = 0 THEN NULL ELSE (sign(c.total_items_purchased) * sign(c.order_count) * ((2 * 100 * abs(c.total_items_purchased) + abs(c.order_count)) // (2 * abs(c.order_count))))::DOUBLE / 100 END) AS avg_items_per_order,
       c.total_spend, c.avg_order_value,
       ((CASE WHEN (c.order_count * 100) = 0 THEN NULL ELSE (sign(((c.total_spend) * 100)::HUGEINT) * sign(c.order_count * 100) * ((2 * 100 * abs(((c.total_spend) * 100)::HUGEINT) + abs(c.order_count * 100)) // (2 * abs(c.order_count * 100))))::DOUBLE / 100 END))::DECIMAL(18,2) AS avg_spend_per_order,
       c.recency_score, c.frequency_score, c.monetary_score, c.rfm_total_score,
       c.avg_review_score, c.is_repeat_customer,
       b.credit_card_order_count, b.boleto_order_count, b.voucher_order_count,
       b.avg_payment_installments, b.avg_actual_delivery_days, b.avg_delivery_delay_days,
       b.late_delivery_count, b.late_delivery_rate
FROM fct_customer_orders c
LEFT JOIN dim_customers d ON c.customer_id = d.customer_id
LEFT JOIN behaviour b ON c.customer_id = b.customer_id
