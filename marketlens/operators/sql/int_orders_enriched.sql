-- int_orders_enriched
-- reads: int_orders_with_payments, int_orders_with_items, int_orders_with_reviews, stg_customers
SELECT p.order_id, c.customer_unique_id AS customer_id,
       c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       p.order_status, p.order_purchase_timestamp, p.order_approved_at, p.order_delivered_carrier_date, p.order_delivered_customer_date, p.order_estimated_delivery_date,
       p.total_payment_value, p.max_payment_installments, p.payment_type_count, p.has_credit_card, p.has_boleto, p.has_voucher, p.has_debit_card,
       i.item_count, i.seller_count, i.total_items_price, i.total_shipping_value, i.total_order_value, i.earliest_shipping_limit_date,
       coalesce(r.review_count, 0) AS review_count,
       r.avg_review_score, r.min_review_score, r.max_review_score,
       r.first_review_date, r.last_review_answer_timestamp,
       date_diff('day', (p.order_purchase_timestamp)::DATE, (p.order_delivered_customer_date)::DATE)::BIGINT AS actual_delivery_days,
       date_diff('day', (p.order_purchase_timestamp)::DATE, (p.order_estimated_delivery_date)::DATE)::BIGINT AS estimated_delivery_days,
       date_diff('day', (p.order_estimated_delivery_date)::DATE, (p.order_delivered_customer_date)::DATE)::BIGINT AS delivery_delay_days,
       CASE WHEN date_diff('day', (p.order_estimated_delivery_date)::DATE, (p.order_delivered_customer_date)::DATE)::BIGINT < 0 THEN 'early' WHEN date_diff('day', (p.order_estimated_delivery_date)::DATE, (p.order_delivered_customer_date)::DATE)::BIGINT = 0 THEN 'on_time'
            WHEN date_diff('day', (p.order_estimated_delivery_date)::DATE, (p.order_delivered_customer_date)::DATE)::BIGINT > 0 THEN 'late' ELSE 'unknown' END AS delivery_status
FROM int_orders_with_payments p
LEFT JOIN int_orders_with_items i ON p.order_id = i.order_id
LEFT JOIN int_orders_with_reviews r ON p.order_id = r.order_id
LEFT JOIN stg_customers c ON p.customer_id = c.customer_id
