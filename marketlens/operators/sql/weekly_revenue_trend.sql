-- weekly_revenue_trend
-- reads: fct_revenue
SELECT order_week, count(*) AS order_count, sum(gmv)::DECIMAL(18,2) AS gmv,
       sum(total_order_value)::DECIMAL(18,2) AS total_order_value,
       count(*) FILTER (WHERE is_delivered) AS delivered_orders
FROM fct_revenue GROUP BY order_week
