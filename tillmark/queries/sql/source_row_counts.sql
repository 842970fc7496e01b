-- uses: current_sales current_customers current_products
SELECT 'sales_source' AS table_name, count(*) AS row_count FROM current_sales
UNION ALL SELECT 'dim_customer_source', count(*) FROM current_customers
UNION ALL SELECT 'dim_product_source', count(*) FROM current_products
UNION ALL SELECT 'dim_store_source', count(*) FROM dim_store_source
UNION ALL SELECT 'dim_region_source', count(*) FROM dim_region_source
