-- The staged products with all deliveries applied.
-- uses: upsert_product_source
SELECT * REPLACE (trim(product_name, ' ') AS product_name, trim(category, ' ') AS category)
FROM upsert_product_source
