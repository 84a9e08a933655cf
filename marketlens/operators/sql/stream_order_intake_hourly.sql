-- stream_order_intake_hourly
-- reads: raw tables only
SELECT date_trunc('hour', timezone('America/Sao_Paulo', order_purchase_timestamp)) AS hour_start, order_status,
       count(*) AS orders
FROM purchase_orders GROUP BY 1, 2
