-- Product measures cast to integers, truncated toward zero.
SELECT product_id, product_category_name, CASE WHEN product_name_lenght IS NULL OR isnan(product_name_lenght) OR product_name_lenght <= -2147483649 OR product_name_lenght >= 2147483648 THEN NULL ELSE CAST(trunc(product_name_lenght) AS INTEGER) END AS product_name_lenght, CASE WHEN product_description_lenght IS NULL OR isnan(product_description_lenght) OR product_description_lenght <= -2147483649 OR product_description_lenght >= 2147483648 THEN NULL ELSE CAST(trunc(product_description_lenght) AS INTEGER) END AS product_description_lenght, CASE WHEN product_photos_qty IS NULL OR isnan(product_photos_qty) OR product_photos_qty <= -2147483649 OR product_photos_qty >= 2147483648 THEN NULL ELSE CAST(trunc(product_photos_qty) AS INTEGER) END AS product_photos_qty, CASE WHEN product_weight_g IS NULL OR isnan(product_weight_g) OR product_weight_g <= -2147483649 OR product_weight_g >= 2147483648 THEN NULL ELSE CAST(trunc(product_weight_g) AS INTEGER) END AS product_weight_g, CASE WHEN product_length_cm IS NULL OR isnan(product_length_cm) OR product_length_cm <= -2147483649 OR product_length_cm >= 2147483648 THEN NULL ELSE CAST(trunc(product_length_cm) AS INTEGER) END AS product_length_cm, CASE WHEN product_height_cm IS NULL OR isnan(product_height_cm) OR product_height_cm <= -2147483649 OR product_height_cm >= 2147483648 THEN NULL ELSE CAST(trunc(product_height_cm) AS INTEGER) END AS product_height_cm, CASE WHEN product_width_cm IS NULL OR isnan(product_width_cm) OR product_width_cm <= -2147483649 OR product_width_cm >= 2147483648 THEN NULL ELSE CAST(trunc(product_width_cm) AS INTEGER) END AS product_width_cm FROM products
