-- standardize_city_names
-- reads: raw tables only
WITH names AS (
  SELECT customer_city AS spelling FROM customers UNION ALL SELECT seller_city FROM sellers UNION ALL SELECT geolocation_city FROM geolocation
), counts AS (
  SELECT spelling, count(*) AS row_count, nfc_normalize(trim(regexp_replace(lower(spelling), '[\s\x{00A0}]+', ' ', 'g'))) AS tidy
  FROM names WHERE spelling IS NOT NULL GROUP BY 1
), forms AS (
  SELECT strip_accents(tidy) AS city, tidy, sum(row_count) AS n FROM counts GROUP BY 1, 2
), usual AS (
  SELECT DISTINCT ON (city) city, tidy AS usual FROM forms ORDER BY city, n DESC, tidy
)
SELECT spelling, nullif(usual, '') AS standard_city, row_count FROM counts JOIN usual ON city = strip_accents(tidy)
