-- fct_order_features
-- reads: fct_orders, stg_order_items, dim_products
WITH basket AS (
  SELECT i.order_id, count(*) AS item_count, count(DISTINCT i.seller_id) AS seller_count,
         count(DISTINCT p.product_category_name_english) AS category_count,
         sum(i.price)::DECIMAL(18,2) AS total_items_price,
         sum(i.price)::DECIMAL(18,2) AS avg_item_price,
         sum(i.shipping_value)::DECIMAL(18,2) AS total_shipping_value,
         (CASE WHEN (count(p.product_weight_g)) = 0 THEN NULL ELSE (sign(sum(p.product_weight_g)::HUGEINT) * sign(count(p.product_weight_g)) * ((2 * 100 * abs(sum(p.product_weight_g)::HUGEINT) + abs(count(p.product_weight_g))) // (2 * abs(count(p.product_weight_g)))))::DOUBLE / 100 END) AS avg_product_weight_g,
         (CASE WHEN (count(p.product_volume_cm3)) = 0 THEN NULL ELSE (sign(sum(p.product_volume_cm3)::HUGEINT) * sign(count(p.product_volume_cm3)) * ((2 * 100 * abs(sum(p.product_volume_cm3)::HUGEINT) + abs(count(p.product_volume_cm3))) // (2 * abs(count(p.product_volume_cm3)))))::DOUBLE / 100 END) AS avg_product_volume_cm3
  FROM stg_order_items i JOIN dim_products p ON i.product_id = p.product_id
  GROUP BY i.order_id
)
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp AS meta_order_purchase_timestamp,
       o.order_status, o.customer_state,
       hour(o.order_purchase_timestamp)::BIGINT AS order_hour,
       (dayofweek(o.order_purchase_timestamp) + 1)::BIGINT AS order_day_of_week,
       month(o.order_purchase_timestamp)::BIGINT AS order_month,
       year(o.order_purchase_timestamp)::BIGINT AS order_year,
       b.item_count, b.seller_count, b.category_count, b.total_items_price, b.avg_item_price,
       b.total_shipping_value, b.avg_product_weight_g, b.avg_product_volume_cm3,
       o.total_payment_value, o.max_payment_installments, o.payment_type_count, o.has_credit_card, o.has_boleto, o.has_voucher, o.has_debit_card,
       o.actual_delivery_days, o.estimated_delivery_days, o.delivery_delay_days, o.is_late_delivery
FROM fct_orders o LEFT JOIN basket b ON o.order_id = b.order_id
WHERE o.order_status = 'delivered'
