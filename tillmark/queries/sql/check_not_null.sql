SELECT table_name, column_name, row_count, row_count - filled AS failures, if(filled = row_count, 'PASS', 'FAIL') AS status
FROM (
    UNPIVOT (
        SELECT 'sales_source' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM sales_source
        UNION ALL BY NAME
        SELECT 'dim_customer_source' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_customer_source
        UNION ALL BY NAME
        SELECT 'dim_product_source' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_product_source
        UNION ALL BY NAME
        SELECT 'dim_store_source' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_store_source
        UNION ALL BY NAME
        SELECT 'dim_region_source' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_region_source
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
