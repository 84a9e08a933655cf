-- seller_cohort_retention
-- reads: stg_order_items, stg_orders, stg_sellers
WITH sales AS (
  SELECT DISTINCT i.seller_id, date_trunc('month', o.order_purchase_timestamp)::DATE AS m
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
  WHERE o.order_status <> 'canceled' AND i.seller_id IN (SELECT seller_id FROM stg_sellers)
), c AS (
  SELECT seller_id, min(m) AS cohort_month FROM sales GROUP BY seller_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month
), act AS (
  SELECT cohort_month, date_diff('month', cohort_month, m)::BIGINT AS months_since, count(*) AS active_sellers
  FROM sales JOIN c USING (seller_id) GROUP BY 1, 2
)
SELECT cohort_month, months_since, active_sellers, cohort_size,
       (CASE WHEN (cohort_size) = 0 THEN NULL ELSE ((2 * 10000 * (active_sellers) + (cohort_size)) // (2 * (cohort_size)))::DOUBLE / 10000 END) AS retention
FROM act JOIN sizes USING (cohort_month)
