-- stg_orders
-- reads: raw tables only
SELECT order_id, customer_id, order_status,
       timezone('America/Sao_Paulo', order_purchase_timestamp) AS order_purchase_timestamp, timezone('America/Sao_Paulo', order_approved_at) AS order_approved_at, timezone('America/Sao_Paulo', order_delivered_carrier_date) AS order_delivered_carrier_date, timezone('America/Sao_Paulo', order_delivered_customer_date) AS order_delivered_customer_date, timezone('America/Sao_Paulo', order_estimated_delivery_date) AS order_estimated_delivery_date
FROM purchase_orders
