-- read_csv_inferred
-- reads: raw tables only
SELECT customer_id, customer_unique_id, customer_zip_code_prefix::INTEGER AS customer_zip_code_prefix,
       customer_city, customer_state
FROM customers
