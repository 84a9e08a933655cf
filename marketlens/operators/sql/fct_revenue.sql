-- fct_revenue
-- reads: fct_orders
SELECT order_purchase_timestamp::DATE AS order_date, (order_purchase_timestamp::DATE - dayofweek(order_purchase_timestamp::DATE)::INTEGER) AS order_week, date_trunc('month', (order_purchase_timestamp)::DATE)::DATE AS order_month, date_trunc('quarter', order_purchase_timestamp::DATE)::DATE AS order_quarter, year(order_purchase_timestamp)::BIGINT AS order_year,
       customer_state, customer_city, order_id, customer_id, order_status,
       item_count, seller_count, total_payment_value AS gmv,
       total_items_price, total_shipping_value, total_order_value,
       is_delivered, is_late_delivery, has_review
FROM fct_orders WHERE (order_status IS NOT NULL AND order_status <> 'canceled')
