WITH o AS (SELECT DISTINCT * FROM market_orders),
past AS (SELECT order_id, customer_id,
                date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000.0 AS estimated_days,
                CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1.0 ELSE 0.0 END AS late
         FROM o),
i AS (SELECT DISTINCT order_id, order_item_id, product_id FROM order_items),
pr AS (SELECT p.product_id, coalesce(n.product_category_name_english, p.product_category_name) AS category
       FROM products p LEFT JOIN category_names n ON p.product_category_name = n.product_category_name),
rates AS (SELECT pr.category, avg(late) AS rate FROM past JOIN i USING (order_id) LEFT JOIN pr USING (product_id)
          WHERE pr.category IS NOT NULL GROUP BY pr.category),
st AS (SELECT upper(trim(c.customer_state)) AS st, median(estimated_days) AS days
       FROM past JOIN customers c USING (customer_id)
       WHERE c.customer_state IS NOT NULL AND estimated_days IS NOT NULL GROUP BY 1)
SELECT r.request_id, coalesce(st.days, 25.0)::DOUBLE AS estimated_days, r.product_weight_g::DOUBLE AS product_weight_g,
       r.product_volume_cm3::DOUBLE AS product_volume_cm3, r.freight_value::DOUBLE AS freight_value, r.price::DOUBLE AS price,
       (r.price + r.freight_value)::DOUBLE AS payment_value,
       (CASE WHEN upper(trim(r.seller_state)) = upper(trim(r.customer_state)) THEN 1 ELSE 0 END)::INT AS same_state,
       (CASE WHEN lower(trim(r.purchase_weekday)) IN ('saturday', 'sunday') THEN 1 ELSE 0 END)::INT AS is_weekend,
       CASE WHEN r.price + r.freight_value <= 0 THEN 0.0 ELSE r.freight_value / (r.price + r.freight_value) END AS freight_ratio,
       0.0::DOUBLE AS seller_avg_delay, coalesce(rates.rate, 0.08)::DOUBLE AS category_late_rate,
       r.payment_installments, r.product_photos_qty
FROM delivery_requests r LEFT JOIN rates ON r.product_category_name_english = rates.category
     LEFT JOIN st ON upper(trim(r.customer_state)) = st.st
