-- rfm_segment_summary
-- reads: fct_customer_orders, dim_customers
SELECT d.customer_segment, count(*) AS persons,
       sum(c.total_spend)::DECIMAL(18,2) AS total_spend,
       ((CASE WHEN (count(c.total_spend) * 100) = 0 THEN NULL ELSE (sign(sum(round((c.total_spend) * 100))::HUGEINT) * sign(count(c.total_spend) * 100) * ((2 * 100 * abs(sum(round((c.total_spend) * 100))::HUGEINT) + abs(count(c.total_spend) * 100)) // (2 * abs(count(c.total_spend) * 100))))::DOUBLE / 100 END))::DECIMAL(18,2) AS avg_spend,
       (CASE WHEN (count(c.order_count)) = 0 THEN NULL ELSE (sign(sum(c.order_count)::HUGEINT) * sign(count(c.order_count)) * ((2 * 100 * abs(sum(c.order_count)::HUGEINT) + abs(count(c.order_count))) // (2 * abs(count(c.order_count)))))::DOUBLE / 100 END) AS avg_orders
FROM fct_customer_orders c JOIN dim_customers d ON c.customer_id = d.customer_id
GROUP BY d.customer_segment
