-- dim_customers
-- reads: int_customers_with_orders, customer_scores
SELECT a.customer_id, a.customer_city, a.customer_state, a.customer_zip_code_prefix,
       CASE WHEN b.recency_score = 4 AND b.frequency_score = 4 AND b.monetary_score = 4 THEN 'champions' WHEN b.frequency_score >= 3 AND b.monetary_score >= 3 THEN 'loyal' WHEN b.recency_score >= 3 AND b.frequency_score >= 2 THEN 'potential_loyalist' WHEN b.recency_score >= 3 AND b.frequency_score = 1 AND b.monetary_score <= 2 THEN 'promising' WHEN b.recency_score >= 3 AND b.frequency_score = 1 THEN 'new_customer' WHEN b.recency_score = 2 AND b.frequency_score >= 2 AND b.monetary_score >= 2 THEN 'needs_attention' WHEN b.recency_score = 1 AND b.frequency_score >= 3 AND b.monetary_score >= 3 THEN 'cant_lose_them' WHEN b.recency_score <= 2 AND b.frequency_score >= 3 AND b.monetary_score >= 3 THEN 'at_risk' WHEN b.recency_score <= 2 AND b.frequency_score >= 3 THEN 'frequent_low_spender' WHEN b.recency_score = 1 AND b.frequency_score = 1 AND b.monetary_score = 1 THEN 'lost' WHEN b.recency_score <= 2 AND b.frequency_score <= 2 THEN 'hibernating' ELSE 'other' END AS customer_segment
FROM int_customers_with_orders a LEFT JOIN customer_scores b ON a.customer_id = b.customer_id
