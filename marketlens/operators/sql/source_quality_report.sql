-- source_quality_report
-- reads: check_unique_keys, check_not_null, check_relationships, check_accepted_values
SELECT d.table_name, d.column_name, d.check_name,
       coalesce(f.failures, 0)::BIGINT AS failures,
       CASE WHEN coalesce(f.failures, 0) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (VALUES ('purchase_orders', 'order_id', 'unique'), ('customers', 'customer_id', 'unique'), ('products', 'product_id', 'unique'), ('sellers', 'seller_id', 'unique'), ('purchase_orders', 'order_id', 'not_null'), ('purchase_orders', 'customer_id', 'not_null'), ('purchase_orders', 'order_status', 'not_null'), ('order_items', 'order_id', 'not_null'), ('order_items', 'product_id', 'not_null'), ('order_items', 'price', 'not_null'), ('order_items', 'seller_id', 'not_null'), ('order_payments', 'order_id', 'not_null'), ('order_payments', 'payment_value', 'not_null'), ('order_reviews', 'order_id', 'not_null'), ('customers', 'customer_id', 'not_null'), ('products', 'product_id', 'not_null'), ('sellers', 'seller_id', 'not_null'), ('purchase_orders', 'customer_id', 'relationships'), ('order_items', 'order_id', 'relationships'), ('order_items', 'product_id', 'relationships'), ('order_items', 'seller_id', 'relationships'), ('order_payments', 'order_id', 'relationships'), ('order_reviews', 'order_id', 'relationships'), ('purchase_orders', 'order_status', 'accepted_values'), ('order_payments', 'payment_type', 'accepted_values')) d(table_name, column_name, check_name)
LEFT JOIN (
  SELECT table_name, column_name, 'unique' AS check_name, count(*) AS failures
  FROM check_unique_keys GROUP BY 1, 2
  UNION ALL SELECT table_name, column_name, 'not_null', null_rows FROM check_not_null
  UNION ALL SELECT table_name, column_name, 'relationships', sum(rows)
  FROM check_relationships GROUP BY 1, 2
  UNION ALL SELECT table_name, column_name, 'accepted_values', count(*)
  FROM check_accepted_values GROUP BY 1, 2
) f ON d.table_name = f.table_name AND d.column_name = f.column_name AND d.check_name = f.check_name
