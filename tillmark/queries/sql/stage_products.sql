SELECT * REPLACE (trim(product_name, ' ') AS product_name, trim(category, ' ') AS category)
FROM dim_product_source
