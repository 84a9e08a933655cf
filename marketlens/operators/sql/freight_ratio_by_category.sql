-- freight_ratio_by_category
-- reads: stg_order_items, dim_products
SELECT p.product_category_name_english, count(*) AS items,
       sum(i.price)::DECIMAL(18,2) AS price, sum(i.shipping_value)::DECIMAL(18,2) AS shipping,
       (CASE WHEN (((sum(i.price)) * 100)::HUGEINT) = 0 THEN NULL ELSE (sign(((sum(i.shipping_value)) * 100)::HUGEINT) * sign(((sum(i.price)) * 100)::HUGEINT) * ((2 * 10000 * abs(((sum(i.shipping_value)) * 100)::HUGEINT) + abs(((sum(i.price)) * 100)::HUGEINT)) // (2 * abs(((sum(i.price)) * 100)::HUGEINT))))::DOUBLE / 10000 END) AS freight_ratio
FROM stg_order_items i JOIN dim_products p ON i.product_id = p.product_id
GROUP BY 1
