-- stg_sellers
-- reads: raw tables only
SELECT seller_id, seller_zip_code_prefix::BIGINT::VARCHAR AS seller_zip_code_prefix,
       lower(seller_city) AS seller_city, lower(seller_state) AS seller_state
FROM sellers
