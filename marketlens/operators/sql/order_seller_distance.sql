-- order_seller_distance
-- reads: stg_orders, stg_order_items, stg_customers, stg_sellers, zip_centroids
WITH accounts AS (
  SELECT order_id, max(customer_id) AS account_id FROM stg_orders GROUP BY order_id
), pairs AS (
  SELECT DISTINCT order_id, seller_id FROM stg_order_items
)
SELECT p.order_id, p.seller_id, c.customer_zip_code_prefix AS customer_zip,
       s.seller_zip_code_prefix AS seller_zip,
       2 * 6371.0 * asin(sqrt(
         pow(sin((radians(sc.lat) - radians(cc.lat)) / 2), 2)
         + cos(radians(cc.lat)) * cos(radians(sc.lat))
           * pow(sin((radians(sc.lng) - radians(cc.lng)) / 2), 2))) AS distance_km
FROM pairs p
JOIN accounts a ON p.order_id = a.order_id
LEFT JOIN stg_customers c ON a.account_id = c.customer_id
LEFT JOIN stg_sellers s ON p.seller_id = s.seller_id
LEFT JOIN zip_centroids cc ON c.customer_zip_code_prefix = cc.zip_code_prefix
LEFT JOIN zip_centroids sc ON s.seller_zip_code_prefix = sc.zip_code_prefix
