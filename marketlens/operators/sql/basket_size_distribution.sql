-- basket_size_distribution
-- reads: fct_orders
SELECT item_count, count(*) AS orders,
       (CASE WHEN ((SELECT count(*) FROM fct_orders)) = 0 THEN NULL ELSE (sign(count(*)) * sign((SELECT count(*) FROM fct_orders)) * ((2 * 10000 * abs(count(*)) + abs((SELECT count(*) FROM fct_orders))) // (2 * abs((SELECT count(*) FROM fct_orders)))))::DOUBLE / 10000 END) AS share
FROM fct_orders GROUP BY item_count
