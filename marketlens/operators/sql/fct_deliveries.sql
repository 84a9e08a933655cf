-- fct_deliveries
-- reads: fct_orders
SELECT order_purchase_timestamp::DATE AS order_date, date_trunc('month', (order_purchase_timestamp)::DATE)::DATE AS order_month, year(order_purchase_timestamp)::BIGINT AS order_year,
       order_id, customer_id, customer_state, customer_city, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       actual_delivery_days, estimated_delivery_days, delivery_delay_days, delivery_status,
       is_delivered, is_late_delivery
FROM fct_orders
