-- check_unique_keys
-- reads: raw tables only
SELECT 'purchase_orders' AS table_name, 'order_id' AS column_name, order_id::VARCHAR AS key_value, count(*) AS occurrences FROM purchase_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1 UNION ALL SELECT 'customers' AS table_name, 'customer_id' AS column_name, customer_id::VARCHAR AS key_value, count(*) AS occurrences FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1 UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, product_id::VARCHAR AS key_value, count(*) AS occurrences FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1 UNION ALL SELECT 'sellers' AS table_name, 'seller_id' AS column_name, seller_id::VARCHAR AS key_value, count(*) AS occurrences FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
