-- deduplicate_raw_extracts
-- reads: raw tables only
SELECT 'purchase_orders' AS table_name, (SELECT count(*) FROM purchase_orders) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS rows_out UNION ALL SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS rows_out UNION ALL SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS rows_out UNION ALL SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS rows_out UNION ALL SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_out UNION ALL SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS rows_out UNION ALL SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS rows_out UNION ALL SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS rows_out UNION ALL SELECT 'product_category_name_translation' AS table_name, (SELECT count(*) FROM product_category_name_translation) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_category_name_translation)) AS rows_out
