-- stg_order_items
-- reads: raw tables only
SELECT order_id, order_item_id::BIGINT AS order_item_id, product_id, seller_id,
       shipping_limit_date,
       round(price::DECIMAL(38,9), 2)::DECIMAL(18,2) AS price,
       round(freight_value::DECIMAL(38,9), 2)::DECIMAL(18,2) AS shipping_value
FROM order_items
