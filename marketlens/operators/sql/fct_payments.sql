-- fct_payments
-- reads: stg_order_payments, fct_orders
SELECT o.order_purchase_timestamp::DATE AS order_date, date_trunc('month', (o.order_purchase_timestamp)::DATE)::DATE AS order_month, year(o.order_purchase_timestamp)::BIGINT AS order_year,
       o.order_id, o.customer_id, o.customer_state,
       p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       p.payment_installments > 1 AS is_installment, o.is_delivered
FROM stg_order_payments p JOIN fct_orders o ON p.order_id = o.order_id
