-- payment_mix_by_month
-- reads: fct_payments
WITH m AS (
  SELECT order_month, payment_type, count(*) AS payments,
         sum(payment_value)::DECIMAL(18,2) AS payment_value,
         (CASE WHEN (count(payment_installments)) = 0 THEN NULL ELSE (sign(sum(payment_installments)::HUGEINT) * sign(count(payment_installments)) * ((2 * 100 * abs(sum(payment_installments)::HUGEINT) + abs(count(payment_installments))) // (2 * abs(count(payment_installments)))))::DOUBLE / 100 END) AS avg_installments
  FROM fct_payments GROUP BY ALL
)
SELECT order_month, payment_type, payments, payment_value,
       (CASE WHEN (((sum(payment_value) OVER (PARTITION BY order_month)) * 100)::HUGEINT) = 0 THEN NULL ELSE (sign(((payment_value) * 100)::HUGEINT) * sign(((sum(payment_value) OVER (PARTITION BY order_month)) * 100)::HUGEINT) * ((2 * 10000 * abs(((payment_value) * 100)::HUGEINT) + abs(((sum(payment_value) OVER (PARTITION BY order_month)) * 100)::HUGEINT)) // (2 * abs(((sum(payment_value) OVER (PARTITION BY order_month)) * 100)::HUGEINT))))::DOUBLE / 10000 END) AS value_share,
       avg_installments
FROM m
