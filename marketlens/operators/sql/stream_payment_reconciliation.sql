-- stream_payment_reconciliation
-- reads: raw tables only
WITH ids AS (
  SELECT order_id FROM purchase_orders UNION SELECT order_id FROM order_items UNION SELECT order_id FROM order_payments
), known AS (SELECT DISTINCT order_id, true AS known FROM purchase_orders), ordered AS (
  SELECT order_id, sum(round(price::DECIMAL(38,9), 2) + round(freight_value::DECIMAL(38,9), 2)) AS v FROM order_items GROUP BY 1
), paid AS (
  SELECT order_id, sum(round(payment_value::DECIMAL(38,9), 2)) AS v FROM order_payments GROUP BY 1
), g AS (
  SELECT order_id, coalesce(known, false) AS known_order, o.v::DECIMAL(18,2) AS order_value, p.v::DECIMAL(18,2) AS paid_value,
         (coalesce(p.v, 0) - coalesce(o.v, 0))::DECIMAL(18,2) AS balance
  FROM ids LEFT JOIN known USING (order_id) LEFT JOIN ordered o USING (order_id) LEFT JOIN paid p USING (order_id)
)
SELECT *, CASE WHEN NOT known_order THEN 'unknown_order' WHEN paid_value IS NULL THEN 'unpaid' WHEN balance < 0 THEN 'underpaid'
               WHEN balance > 0 THEN 'overpaid' ELSE 'settled' END AS state
FROM g
