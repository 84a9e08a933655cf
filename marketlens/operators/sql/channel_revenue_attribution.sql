-- channel_revenue_attribution
-- reads: raw tables only
WITH paid AS (
  SELECT order_id, sum(round(payment_value::DECIMAL(38,9), 2)) AS gmv FROM order_payments GROUP BY 1
), bought AS (
  SELECT o.order_id, c.customer_unique_id AS person, min(o.order_purchase_timestamp) AS t, coalesce(any_value(p.gmv), 0)::DOUBLE AS gmv
  FROM purchase_orders o JOIN customers c USING (customer_id) LEFT JOIN paid p ON p.order_id = o.order_id
  WHERE o.order_status <> 'canceled' GROUP BY 1, 2
), visits AS (
  SELECT DISTINCT customer_unique_id AS person, channel, touched_at FROM marketing_touches WHERE channel IS NOT NULL
), seen AS (
  SELECT b.order_id, b.person, v.channel, count(*) AS n
  FROM bought b JOIN visits v ON v.person = b.person AND v.touched_at BETWEEN b.t - INTERVAL 720 HOUR AND b.t GROUP BY 1, 2, 3
), shares AS (
  SELECT *, n / sum(n) OVER (PARTITION BY order_id, person) AS share FROM seen
), g AS (
  SELECT date_trunc('month', b.t AT TIME ZONE 'America/Sao_Paulo')::DATE AS order_month, s.channel, count(*) AS orders, sum(b.gmv * coalesce(s.share, 1)) AS attributed_gmv
  FROM bought b LEFT JOIN shares s ON s.order_id = b.order_id AND s.person = b.person GROUP BY 1, 2
)
SELECT g.order_month, g.channel, g.orders, g.attributed_gmv, m.spend_brl::BIGINT AS spend_brl, g.attributed_gmv / nullif(m.spend_brl, 0) AS return_on_spend
FROM g LEFT JOIN marketing_spend m ON strptime(m.month, '%Y-%m')::DATE = g.order_month AND m.channel = g.channel
