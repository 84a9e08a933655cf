-- quarantine_invalid_orders
-- reads: raw tables only
WITH flagged AS (
  SELECT o.*,
         list_sort(list_filter([
           CASE WHEN count(*) OVER (PARTITION BY o.order_id) > 1 THEN 'duplicate_order_id' END,
           CASE WHEN o.customer_id IS NULL THEN 'null_customer_id' END,
           CASE WHEN o.customer_id IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
                THEN 'unknown_customer_id' END,
           CASE WHEN o.order_status IS NULL THEN 'null_order_status' END,
           CASE WHEN o.order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable',
                                            'invoiced', 'processing', 'created', 'approved')
                THEN 'invalid_order_status' END], lambda x: x IS NOT NULL)) AS failed_checks
  FROM purchase_orders o
)
SELECT * FROM flagged WHERE len(failed_checks) > 0
