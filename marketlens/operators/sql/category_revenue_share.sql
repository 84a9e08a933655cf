-- category_revenue_share
-- reads: fct_category_performance
SELECT order_month, product_category_name_english, total_revenue AS revenue,
       (sum(total_revenue) OVER (PARTITION BY order_month))::DECIMAL(18,2) AS month_revenue,
       (CASE WHEN (((sum(total_revenue) OVER (PARTITION BY order_month)) * 100)::HUGEINT) = 0 THEN NULL ELSE (sign(((total_revenue) * 100)::HUGEINT) * sign(((sum(total_revenue) OVER (PARTITION BY order_month)) * 100)::HUGEINT) * ((2 * 10000 * abs(((total_revenue) * 100)::HUGEINT) + abs(((sum(total_revenue) OVER (PARTITION BY order_month)) * 100)::HUGEINT)) // (2 * abs(((sum(total_revenue) OVER (PARTITION BY order_month)) * 100)::HUGEINT))))::DOUBLE / 10000 END) AS revenue_share
FROM fct_category_performance
