-- global_ntile
-- reads: int_customers_with_orders
SELECT customer_id, customer_city, customer_state, customer_zip_code_prefix, total_spend,
       ntile(4) OVER (ORDER BY total_spend ASC NULLS FIRST, customer_id ASC NULLS FIRST, customer_state ASC NULLS FIRST, customer_city ASC NULLS FIRST, customer_zip_code_prefix ASC NULLS FIRST)::BIGINT AS spend_quartile
FROM int_customers_with_orders
