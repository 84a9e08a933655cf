-- top_products_by_revenue
-- reads: fct_product_features
SELECT product_id, product_category_name_english, revenue, total_items_sold, revenue_rank
FROM (SELECT product_id, product_category_name_english, total_revenue AS revenue, total_items_sold,
             rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
      FROM fct_product_features WHERE total_revenue IS NOT NULL)
WHERE revenue_rank <= 20
