-- check_source_freshness
-- reads: raw tables only
SELECT max(order_purchase_timestamp) AS max_loaded_at,
       TIMESTAMPTZ '2023-09-15 00:00:00+00' AS as_of,
       date_diff('second', max(order_purchase_timestamp), TIMESTAMPTZ '2023-09-15 00:00:00+00') AS age_seconds,
       CASE WHEN date_diff('second', max(order_purchase_timestamp), TIMESTAMPTZ '2023-09-15 00:00:00+00') > 30 * 86400 THEN 'error'
            WHEN date_diff('second', max(order_purchase_timestamp), TIMESTAMPTZ '2023-09-15 00:00:00+00') > 7 * 86400 THEN 'warn'
            ELSE 'pass' END AS status
FROM purchase_orders
