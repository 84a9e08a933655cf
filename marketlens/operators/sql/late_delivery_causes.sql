-- late_delivery_causes
-- reads: raw tables only
WITH delays AS (
  SELECT *, date_diff('day', (order_estimated_delivery_date AT TIME ZONE 'America/Sao_Paulo')::DATE, (order_delivered_customer_date AT TIME ZONE 'America/Sao_Paulo')::DATE) AS delay
  FROM purchase_orders WHERE order_status = 'delivered'
), late AS (
  SELECT order_id, min(order_purchase_timestamp) AS t, max(order_delivered_carrier_date) AS handover, max(delay) AS delay FROM delays WHERE delay > 0 GROUP BY 1
), deadlines AS (
  SELECT order_id, min(shipping_limit_date) AS deadline FROM order_items GROUP BY 1
), g AS (
  SELECT date_trunc('month', t AT TIME ZONE 'America/Sao_Paulo')::DATE AS order_month,
         CASE WHEN handover > deadline THEN 'seller' WHEN handover <= deadline THEN 'carrier' ELSE 'unknown' END AS cause,
         count(*) AS n, sum(delay)::BIGINT AS days
  FROM late LEFT JOIN deadlines USING (order_id) GROUP BY 1, 2
), m AS (SELECT order_month, sum(n)::BIGINT AS total FROM g GROUP BY 1)
SELECT order_month, cause, n AS late_orders, ((2 * 10000 * n + total) // (2 * total))::DOUBLE / 10000 AS late_share,
       ((2 * 100 * days + n) // (2 * n))::DOUBLE / 100 AS avg_delay_days
FROM g JOIN m USING (order_month)
