SELECT p.product_id, coalesce(n.product_category_name_english, p.product_category_name) AS category,
       CASE WHEN p.product_category_name IS NULL THEN NULL ELSE n.product_category_name IS NOT NULL END AS translated,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm, p.product_photos_qty
FROM products p LEFT JOIN category_names n USING (product_category_name)
