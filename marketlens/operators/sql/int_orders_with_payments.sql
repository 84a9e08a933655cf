-- int_orders_with_payments
-- reads: stg_orders, stg_order_payments
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       total_payment_value, max_payment_installments, payment_type_count, has_credit_card, has_boleto, has_voucher, has_debit_card
FROM stg_orders o
LEFT JOIN (
  SELECT order_id,
         sum(payment_value)::DECIMAL(18,2) AS total_payment_value,
         max(payment_installments) AS max_payment_installments,
         count(DISTINCT payment_type) AS payment_type_count,
         bool_or(payment_type = 'credit card') AS has_credit_card,
         bool_or(payment_type = 'boleto') AS has_boleto,
         bool_or(payment_type = 'voucher') AS has_voucher,
         bool_or(payment_type = 'debit_card') AS has_debit_card
  FROM stg_order_payments GROUP BY order_id
) p ON o.order_id = p.order_id
