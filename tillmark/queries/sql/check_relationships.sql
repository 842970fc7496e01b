-- The status view has exactly the staged sales' ids, so it can have no orphans.
-- uses: customer_parking_merged product_parking_merged customer_summary_merged product_summary_merged
SELECT 'stg_customer_source' AS relation_name, 'region_id' AS column_name, customer_id AS row_id, region_id AS missing_value
FROM current_customers ANTI JOIN dim_region_source USING (region_id) WHERE region_id IS NOT NULL
UNION ALL SELECT 'park_sales_missing_customer', 'sales_id', sales_id, sales_id
FROM customer_parking_merged ANTI JOIN current_sales USING (sales_id)
UNION ALL SELECT 'park_sales_missing_product', 'sales_id', sales_id, sales_id
FROM product_parking_merged ANTI JOIN current_sales USING (sales_id)
UNION ALL SELECT 'stg_customer_sales', 'sales_id', sales_id, sales_id
FROM customer_sales_merged ANTI JOIN current_sales USING (sales_id)
UNION ALL SELECT 'stg_customer_sales', 'customer_id', sales_id, customer_id
FROM customer_sales_merged ANTI JOIN current_customers USING (customer_id)
UNION ALL SELECT 'stg_product_sales', 'sales_id', sales_id, sales_id
FROM product_sales_merged ANTI JOIN customer_sales_merged USING (sales_id)
UNION ALL SELECT 'stg_product_sales', 'product_id', sales_id, product_id
FROM product_sales_merged ANTI JOIN current_products USING (product_id)
UNION ALL SELECT 'stg_product_sales', 'store_id', sales_id, store_id
FROM product_sales_merged ANTI JOIN dim_store_source USING (store_id) WHERE store_id IS NOT NULL
UNION ALL SELECT 'rpt_customer_sales_summary', 'customer_id', customer_id, customer_id
FROM customer_summary_merged ANTI JOIN current_customers USING (customer_id)
UNION ALL SELECT 'rpt_product_sales_summary', 'product_id', product_id, product_id
FROM product_summary_merged ANTI JOIN current_products USING (product_id)
