-- fct_customer_orders_corrected
-- reads: customer_scores
SELECT customer_id, order_count, first_order_date, last_order_date, total_spend, avg_order_value, total_items_purchased, avg_review_score, is_repeat_customer, recency_days, recency_score, frequency_score, monetary_score,
       recency_score + frequency_score + monetary_score AS rfm_total_score
FROM customer_scores
