-- monthly_gmv_by_state
-- reads: fct_revenue
SELECT order_month, customer_state, count(*) AS order_count,
       sum(gmv)::DECIMAL(18,2) AS gmv, ((CASE WHEN (count(gmv) * 100) = 0 THEN NULL ELSE (sign(sum(round((gmv) * 100))::HUGEINT) * sign(count(gmv) * 100) * ((2 * 100 * abs(sum(round((gmv) * 100))::HUGEINT) + abs(count(gmv) * 100)) // (2 * abs(count(gmv) * 100))))::DOUBLE / 100 END))::DECIMAL(18,2) AS avg_gmv
FROM fct_revenue GROUP BY ALL
