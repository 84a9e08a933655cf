-- stream_payment_revenue_daily
-- reads: raw tables only
SELECT d.purchase_date, count(*) AS payments,
       sum(round(p.payment_value::DECIMAL(38,9), 2))::DECIMAL(18,2) AS paid_value
FROM order_payments p
JOIN (SELECT DISTINCT order_id, timezone('America/Sao_Paulo', order_purchase_timestamp)::DATE AS purchase_date
      FROM purchase_orders) d ON p.order_id = d.order_id
GROUP BY 1
