-- stg_product_category_name_translation
-- reads: raw tables only
SELECT product_category_name, product_category_name_english
FROM product_category_name_translation
