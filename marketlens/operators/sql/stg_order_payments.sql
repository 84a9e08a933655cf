-- stg_order_payments
-- reads: raw tables only
SELECT order_id, payment_sequential::BIGINT AS payment_sequential, payment_type,
       payment_installments::BIGINT AS payment_installments,
       round(payment_value::DECIMAL(38,9), 2)::DECIMAL(18,2) AS payment_value
FROM order_payments
