-- installment_profile
-- reads: stg_order_payments
SELECT payment_installments, count(*) AS payments,
       sum(payment_value)::DECIMAL(18,2) AS total_value,
       ((CASE WHEN (count(payment_value) * 100) = 0 THEN NULL ELSE (sign(sum(round((payment_value) * 100))::HUGEINT) * sign(count(payment_value) * 100) * ((2 * 100 * abs(sum(round((payment_value) * 100))::HUGEINT) + abs(count(payment_value) * 100)) // (2 * abs(count(payment_value) * 100))))::DOUBLE / 100 END))::DECIMAL(18,2) AS avg_value
FROM stg_order_payments GROUP BY payment_installments
