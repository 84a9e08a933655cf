-- cohort_retention
-- reads: fct_orders
WITH o AS (
  SELECT customer_id, date_trunc('month', (order_purchase_timestamp)::DATE)::DATE AS m
  FROM fct_orders WHERE customer_id IS NOT NULL
), c AS (
  SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month
), act AS (
  SELECT c.cohort_month, date_diff('month', c.cohort_month, o.m)::BIGINT AS months_since,
         count(DISTINCT o.customer_id) AS active_persons
  FROM o JOIN c ON o.customer_id = c.customer_id GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, a.active_persons, s.cohort_size,
       (CASE WHEN (s.cohort_size) = 0 THEN NULL ELSE (sign(a.active_persons) * sign(s.cohort_size) * ((2 * 10000 * abs(a.active_persons) + abs(s.cohort_size)) // (2 * abs(s.cohort_size))))::DOUBLE / 10000 END) AS retention
FROM act a JOIN sizes s ON a.cohort_month = s.cohort_month
