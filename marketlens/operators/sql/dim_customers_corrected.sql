-- dim_customers_corrected
-- reads: customer_scores
SELECT customer_id, customer_city, customer_state, customer_zip_code_prefix,
       CASE WHEN recency_score = 4 AND frequency_score = 4 AND monetary_score = 4 THEN 'champions' WHEN recency_score = 1 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'cant_lose_them' WHEN recency_score <= 2 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'at_risk' WHEN frequency_score >= 3 AND monetary_score >= 3 THEN 'loyal' WHEN recency_score >= 3 AND frequency_score >= 2 THEN 'potential_loyalist' WHEN recency_score >= 3 AND frequency_score = 1 AND monetary_score <= 2 THEN 'promising' WHEN recency_score >= 3 AND frequency_score = 1 THEN 'new_customer' WHEN recency_score = 2 AND frequency_score >= 2 AND monetary_score >= 2 THEN 'needs_attention' WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'frequent_low_spender' WHEN recency_score = 1 AND frequency_score = 1 AND monetary_score = 1 THEN 'lost' WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'hibernating' ELSE 'other' END AS customer_segment
FROM customer_scores
