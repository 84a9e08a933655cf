-- zip_centroids
-- reads: stg_geolocation
WITH cities AS (
  SELECT geolocation_zip_code_prefix AS z, geolocation_city AS city, count(*) AS n
  FROM stg_geolocation WHERE geolocation_city IS NOT NULL GROUP BY 1, 2
), best AS (
  SELECT z, arg_min(city, struct_pack(a := -n, b := city)) AS city FROM cities GROUP BY z
)
SELECT g.geolocation_zip_code_prefix AS zip_code_prefix, count(*)::BIGINT AS points,
       avg(g.geolocation_lat) AS lat, avg(g.geolocation_lng) AS lng, b.city
FROM stg_geolocation g LEFT JOIN best b ON g.geolocation_zip_code_prefix = b.z
GROUP BY g.geolocation_zip_code_prefix, b.city
