-- stg_geolocation
-- reads: raw tables only
SELECT geolocation_zip_code_prefix::BIGINT::VARCHAR AS geolocation_zip_code_prefix,
       geolocation_lat, geolocation_lng,
       lower(geolocation_city) AS geolocation_city, lower(geolocation_state) AS geolocation_state
FROM geolocation
