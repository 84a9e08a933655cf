-- stg_customers
-- reads: raw tables only
SELECT customer_id, customer_unique_id,
       customer_zip_code_prefix::BIGINT::VARCHAR AS customer_zip_code_prefix,
       lower(customer_city) AS customer_city, lower(customer_state) AS customer_state
FROM customers
