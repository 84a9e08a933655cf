-- fct_cac_payback_corrected
-- reads: fct_orders
WITH firsts AS (
  SELECT customer_id,
         arg_min(struct_pack(t := order_purchase_timestamp, v := total_payment_value),
                 struct_pack(t := order_purchase_timestamp, i := order_id, v := total_payment_value)) AS f
  FROM fct_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), cohorts AS (
  SELECT date_trunc('month', (f.t)::DATE)::DATE AS order_month, count(*) AS new_customer_count,
         ((CASE WHEN (count(f.v) * 100) = 0 THEN NULL ELSE (sign(sum(round((f.v) * 100))::HUGEINT) * sign(count(f.v) * 100) * ((2 * 100 * abs(sum(round((f.v) * 100))::HUGEINT) + abs(count(f.v) * 100)) // (2 * abs(count(f.v) * 100))))::DOUBLE / 100 END))::DECIMAL(18,2) AS avg_first_order_value
  FROM firsts GROUP BY 1
), spend AS (
  SELECT strptime(month, '%Y-%m')::DATE AS order_month, sum(spend_brl)::BIGINT AS total_spend_brl
  FROM marketing_spend GROUP BY 1)

SELECT c.order_month, c.new_customer_count, c.avg_first_order_value, s.total_spend_brl,
       ((CASE WHEN (c.new_customer_count * 100) = 0 THEN NULL ELSE (sign(s.total_spend_brl * 100) * sign(c.new_customer_count * 100) * ((2 * 100 * abs(s.total_spend_brl * 100) + abs(c.new_customer_count * 100)) // (2 * abs(c.new_customer_count * 100))))::DOUBLE / 100 END))::DECIMAL(18,2) AS cac_brl,
       (CASE WHEN (c.new_customer_count * ((c.avg_first_order_value) * 100)::HUGEINT) = 0 THEN NULL ELSE (sign(s.total_spend_brl * 100) * sign(c.new_customer_count * ((c.avg_first_order_value) * 100)::HUGEINT) * ((2 * 100 * abs(s.total_spend_brl * 100) + abs(c.new_customer_count * ((c.avg_first_order_value) * 100)::HUGEINT)) // (2 * abs(c.new_customer_count * ((c.avg_first_order_value) * 100)::HUGEINT))))::DOUBLE / 100 END) AS cac_payback_months
FROM cohorts c LEFT JOIN spend s ON c.order_month = s.order_month
