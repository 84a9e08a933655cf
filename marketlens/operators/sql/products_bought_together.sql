-- products_bought_together
-- reads: raw tables only
WITH b AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM purchase_orders WHERE order_status <> 'canceled')
), c AS (
  SELECT product_id, count(*) AS n FROM b GROUP BY product_id
), p AS (
  SELECT x.product_id AS product_id_a, y.product_id AS product_id_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_id_a, product_id_b, orders_together, ca.n AS orders_a, cb.n AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (ca.n::DOUBLE * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = product_id_a JOIN c cb ON cb.product_id = product_id_b
