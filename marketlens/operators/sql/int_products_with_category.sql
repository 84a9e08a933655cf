-- int_products_with_category
-- reads: stg_products, stg_product_category_name_translation
SELECT p.product_id, p.product_category_name, t.product_category_name_english,
       p.product_name_length, p.product_description_length, p.product_photos_qty,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
       p.product_length_cm * p.product_height_cm * p.product_width_cm AS product_volume_cm3
FROM stg_products p
LEFT JOIN stg_product_category_name_translation t
  ON p.product_category_name = t.product_category_name
