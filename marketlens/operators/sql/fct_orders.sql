-- fct_orders
-- reads: int_orders_enriched
SELECT order_id, customer_id, customer_city, customer_state, customer_zip_code_prefix,
       order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, total_payment_value, max_payment_installments, payment_type_count, has_credit_card, has_boleto, has_voucher, has_debit_card, item_count, seller_count, total_items_price, total_shipping_value, total_order_value, earliest_shipping_limit_date, review_count, avg_review_score, min_review_score, max_review_score, first_review_date, last_review_answer_timestamp,
       actual_delivery_days, estimated_delivery_days, delivery_delay_days, delivery_status,
       order_status = 'delivered' AS is_delivered,
       delivery_delay_days > 0 AS is_late_delivery,
       review_count > 0 AS has_review
FROM int_orders_enriched
