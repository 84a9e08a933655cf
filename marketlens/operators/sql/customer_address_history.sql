-- customer_address_history
-- reads: stg_orders, stg_customers
WITH bought AS (
  SELECT c.customer_unique_id AS person, o.order_purchase_timestamp AS t,
         last(struct_pack(z := c.customer_zip_code_prefix) ORDER BY o.order_id, o.customer_id).z AS zip
  FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id GROUP BY 1, 2
), marked AS (
  SELECT *, row_number() OVER w = 1 OR zip IS DISTINCT FROM lag(zip) OVER w AS opens
  FROM bought WINDOW w AS (PARTITION BY person ORDER BY t)
), runs AS (
  SELECT person, zip, t, lead(t) OVER (PARTITION BY person ORDER BY t) AS next FROM marked WHERE opens
)
SELECT person AS customer_id, zip AS customer_zip_code_prefix, t AS valid_from, next AS valid_to, next IS NULL AS is_current FROM runs
