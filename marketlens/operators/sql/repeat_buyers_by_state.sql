-- repeat_buyers_by_state
-- reads: fct_orders
WITH p AS (
  SELECT customer_id,
         arg_max_null(customer_state, struct_pack(t := order_purchase_timestamp, i := order_id,
                                                  s := customer_state)) AS customer_state,
         count(DISTINCT order_id) AS orders
  FROM fct_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_state, count(*) AS persons,
       count(*) FILTER (WHERE orders >= 2) AS repeat_persons,
       (CASE WHEN (count(*)) = 0 THEN NULL ELSE (sign(count(*) FILTER (WHERE orders >= 2)) * sign(count(*)) * ((2 * 10000 * abs(count(*) FILTER (WHERE orders >= 2)) + abs(count(*))) // (2 * abs(count(*)))))::DOUBLE / 10000 END) AS repeat_rate
FROM p GROUP BY customer_state
