-- customer_scores
-- reads: int_customers_with_orders
WITH base AS (
  SELECT *, date_diff('day', last_order_date::DATE,
                      (SELECT max(last_order_date)::DATE FROM int_customers_with_orders))::BIGINT AS recency_days
  FROM int_customers_with_orders
)
SELECT *,
       ntile(4) OVER (ORDER BY recency_days ASC NULLS FIRST, customer_id ASC NULLS FIRST, customer_state ASC NULLS FIRST, customer_city ASC NULLS FIRST, customer_zip_code_prefix ASC NULLS FIRST)::BIGINT AS recency_score,
       ntile(4) OVER (ORDER BY order_count ASC NULLS FIRST, customer_id ASC NULLS FIRST, customer_state ASC NULLS FIRST, customer_city ASC NULLS FIRST, customer_zip_code_prefix ASC NULLS FIRST)::BIGINT AS frequency_score,
       ntile(4) OVER (ORDER BY total_spend ASC NULLS FIRST, customer_id ASC NULLS FIRST, customer_state ASC NULLS FIRST, customer_city ASC NULLS FIRST, customer_zip_code_prefix ASC NULLS FIRST)::BIGINT AS monetary_score
FROM base
