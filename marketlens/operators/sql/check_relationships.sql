-- check_relationships
-- reads: raw tables only
SELECT 'purchase_orders' AS table_name, 'customer_id' AS column_name, ch.customer_id::VARCHAR AS key_value, count(*) AS rows FROM purchase_orders ch WHERE ch.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers pa WHERE pa.customer_id = ch.customer_id) GROUP BY ch.customer_id UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, ch.order_id::VARCHAR AS key_value, count(*) AS rows FROM order_items ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders pa WHERE pa.order_id = ch.order_id) GROUP BY ch.order_id UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, ch.product_id::VARCHAR AS key_value, count(*) AS rows FROM order_items ch WHERE ch.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products pa WHERE pa.product_id = ch.product_id) GROUP BY ch.product_id UNION ALL SELECT 'order_items' AS table_name, 'seller_id' AS column_name, ch.seller_id::VARCHAR AS key_value, count(*) AS rows FROM order_items ch WHERE ch.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers pa WHERE pa.seller_id = ch.seller_id) GROUP BY ch.seller_id UNION ALL SELECT 'order_payments' AS table_name, 'order_id' AS column_name, ch.order_id::VARCHAR AS key_value, count(*) AS rows FROM order_payments ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders pa WHERE pa.order_id = ch.order_id) GROUP BY ch.order_id UNION ALL SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, ch.order_id::VARCHAR AS key_value, count(*) AS rows FROM order_reviews ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders pa WHERE pa.order_id = ch.order_id) GROUP BY ch.order_id
