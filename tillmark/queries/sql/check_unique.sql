SELECT table_name, column_name, repeated_value, count(*) AS row_count
FROM (
    SELECT 'sales_source', 'sales_id', sales_id::VARCHAR FROM sales_source
    UNION ALL SELECT 'dim_customer_source', 'customer_id', customer_id::VARCHAR FROM dim_customer_source
    UNION ALL SELECT 'dim_customer_source', 'customer_code', customer_code FROM dim_customer_source
    UNION ALL SELECT 'dim_product_source', 'product_id', product_id::VARCHAR FROM dim_product_source
    UNION ALL SELECT 'dim_product_source', 'product_code', product_code FROM dim_product_source
    UNION ALL SELECT 'dim_store_source', 'store_id', store_id::VARCHAR FROM dim_store_source
    UNION ALL SELECT 'dim_region_source', 'region_id', region_id::VARCHAR FROM dim_region_source
    UNION ALL SELECT 'sales_updates', 'sales_id', sales_id::VARCHAR FROM sales_updates
    UNION ALL SELECT 'customer_updates', 'customer_id', customer_id::VARCHAR FROM customer_updates
    UNION ALL SELECT 'product_updates', 'product_id', product_id::VARCHAR FROM product_updates
) checked(table_name, column_name, repeated_value)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
