-- price_elasticity_by_category
-- reads: raw tables only
WITH months AS (
  SELECT order_id, date_trunc('month', min(order_purchase_timestamp) AT TIME ZONE 'America/Sao_Paulo')::DATE AS m
  FROM purchase_orders WHERE order_status <> 'canceled' GROUP BY 1
), sales AS (
  SELECT p.product_category_name, i.product_id, m, count(*) AS units, sum((round(price::DECIMAL(38,9), 2) * 100)::BIGINT)::BIGINT AS cents
  FROM order_items i JOIN months USING (order_id) JOIN products p ON p.product_id = i.product_id WHERE price > 0 GROUP BY ALL
), logs AS (
  SELECT *, ln(units) AS y, ln(((2 * cents + units) // (2 * units)) / 100) AS x, (2 * cents + units) // (2 * units) AS price FROM sales
), centred AS (
  SELECT product_category_name, x - avg(x) OVER w AS x, y - avg(y) OVER w AS y, min(price) OVER w < max(price) OVER w AS moved
  FROM logs WINDOW w AS (PARTITION BY product_id)
)
SELECT product_category_name, count(*) AS product_months, round(sum(x * y) FILTER (moved) / sum(x * x) FILTER (moved), 4) AS elasticity
FROM centred GROUP BY 1
