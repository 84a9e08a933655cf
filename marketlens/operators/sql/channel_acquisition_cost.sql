-- channel_acquisition_cost
-- reads: raw tables only
WITH bought AS (
  SELECT c.customer_unique_id AS person, min(o.order_purchase_timestamp) AS t
  FROM purchase_orders o JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1
), touched AS (
  SELECT b.person, arg_max(m.channel, struct_pack(a := m.touched_at, i := m.touch_id)) AS channel
  FROM bought b JOIN marketing_touches m ON m.customer_unique_id = b.person AND m.touched_at <= b.t
  WHERE m.channel IS NOT NULL GROUP BY b.person
), g AS (
  SELECT date_trunc('month', b.t AT TIME ZONE 'America/Sao_Paulo')::DATE AS order_month, channel, count(*) AS new_customer_count
  FROM bought b LEFT JOIN touched USING (person) GROUP BY 1, 2
)
SELECT g.order_month, g.channel, g.new_customer_count, s.spend_brl::BIGINT AS spend_brl,
       ((CASE WHEN (g.new_customer_count) = 0 THEN NULL ELSE ((2 * 100 * (s.spend_brl) + (g.new_customer_count)) // (2 * (g.new_customer_count)))::DOUBLE / 100 END))::DECIMAL(18,2) AS cac_brl
FROM g LEFT JOIN marketing_spend s ON strptime(s.month, '%Y-%m')::DATE = g.order_month AND s.channel = g.channel
