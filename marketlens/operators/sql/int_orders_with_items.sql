-- int_orders_with_items
-- reads: stg_order_items
SELECT order_id,
       count(order_item_id) AS item_count,
       count(DISTINCT seller_id) AS seller_count,
       sum(price)::DECIMAL(18,2) AS total_items_price,
       sum(shipping_value)::DECIMAL(18,2) AS total_shipping_value,
       sum(price + shipping_value)::DECIMAL(18,2) AS total_order_value,
       min(shipping_limit_date) AS earliest_shipping_limit_date
FROM stg_order_items GROUP BY order_id
