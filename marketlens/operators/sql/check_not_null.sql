-- check_not_null
-- reads: raw tables only
SELECT 'purchase_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM purchase_orders UNION ALL SELECT 'purchase_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM purchase_orders UNION ALL SELECT 'purchase_orders' AS table_name, 'order_status' AS column_name, count(*) FILTER (WHERE order_status IS NULL) AS null_rows FROM purchase_orders UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM order_items UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM order_items UNION ALL SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS null_rows FROM order_items UNION ALL SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS null_rows FROM order_items UNION ALL SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM order_payments UNION ALL SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) FILTER (WHERE payment_value IS NULL) AS null_rows FROM order_payments UNION ALL SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM order_reviews UNION ALL SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM customers UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM products UNION ALL SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS null_rows FROM sellers
