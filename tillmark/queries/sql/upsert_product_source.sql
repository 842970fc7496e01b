SELECT * EXCLUDE (batch_no)
FROM (FROM dim_product_source UNION ALL BY NAME FROM product_updates)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_no DESC NULLS LAST) = 1
