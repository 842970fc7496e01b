SELECT *, rows_read - rows_loaded AS rows_refused
FROM (
    SELECT 'sales_source' AS table_name, count(*) AS rows_read,
           (SELECT count(*) FROM sales_source WHERE COLUMNS(*) IS NOT NULL) AS rows_loaded
    FROM sales_source
    UNION ALL
    SELECT 'dim_customer_source', count(*), (SELECT count(*) FROM dim_customer_source WHERE COLUMNS(*) IS NOT NULL)
    FROM dim_customer_source
    UNION ALL
    SELECT 'dim_product_source', count(*), (SELECT count(*) FROM dim_product_source WHERE COLUMNS(*) IS NOT NULL)
    FROM dim_product_source
    UNION ALL
    SELECT 'dim_store_source', count(*), (SELECT count(*) FROM dim_store_source WHERE COLUMNS(*) IS NOT NULL)
    FROM dim_store_source
    UNION ALL
    SELECT 'dim_region_source', count(*), (SELECT count(*) FROM dim_region_source WHERE COLUMNS(*) IS NOT NULL)
    FROM dim_region_source
)
