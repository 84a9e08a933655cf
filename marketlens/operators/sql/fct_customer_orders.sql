-- fct_customer_orders
-- reads: int_customers_with_orders, customer_scores
SELECT a.customer_id, a.order_count, a.first_order_date, a.last_order_date, a.total_spend, a.avg_order_value, a.total_items_purchased, a.avg_review_score, a.is_repeat_customer,
       b.recency_days, b.recency_score, b.frequency_score, b.monetary_score,
       b.recency_score + b.frequency_score + b.monetary_score AS rfm_total_score
FROM int_customers_with_orders a LEFT JOIN customer_scores b ON a.customer_id = b.customer_id
