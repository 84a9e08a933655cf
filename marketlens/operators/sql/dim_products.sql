-- dim_products
-- reads: int_products_with_category
SELECT * FROM int_products_with_category
