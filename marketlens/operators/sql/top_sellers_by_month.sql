-- top_sellers_by_month
-- reads: fct_seller_performance
WITH s AS (
  SELECT seller_id, order_month, sum(total_revenue)::DECIMAL(18,2) AS revenue,
         sum(item_count)::BIGINT AS items
  FROM fct_seller_performance GROUP BY seller_id, order_month
)
SELECT order_month, seller_id, revenue, items, revenue_rank
FROM (SELECT *, rank() OVER (PARTITION BY order_month ORDER BY revenue DESC) AS revenue_rank
      FROM s WHERE revenue IS NOT NULL)
WHERE revenue_rank <= 10
