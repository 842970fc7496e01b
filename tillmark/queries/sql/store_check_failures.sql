-- uses: stage_customers stage_products check_sales_rules
WITH cells AS (
    FROM (SELECT 'stg_sales_source' AS relation_name, sales_id AS id, COLUMNS(*)::VARCHAR FROM sales_source)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (relation_name, id))))
    UNION ALL
    FROM (SELECT 'stg_customer_source' AS relation_name, customer_id AS id, COLUMNS(*)::VARCHAR FROM stage_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (relation_name, id))))
    UNION ALL
    FROM (SELECT 'stg_product_source' AS relation_name, product_id AS id, COLUMNS(*)::VARCHAR FROM stage_products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (relation_name, id))))
)
SELECT relation_name, column_name, 'not_null' AS check_type, id::VARCHAR AS offender FROM cells WHERE cell IS NULL
UNION ALL
SELECT relation_name, column_name, 'unique', cell
FROM cells
WHERE cell IS NOT NULL AND relation_name || '.' || column_name IN (
    'stg_sales_source.sales_id', 'stg_customer_source.customer_id', 'stg_customer_source.customer_code',
    'stg_product_source.product_id', 'stg_product_source.product_code')
GROUP BY relation_name, column_name, cell
HAVING count(*) > 1
UNION ALL
SELECT 'stg_customer_source', 'region_id', 'relationships', customer_id::VARCHAR
FROM stage_customers ANTI JOIN dim_region_source USING (region_id) WHERE region_id IS NOT NULL
UNION ALL
SELECT 'stg_sales_source', '*', 'rule', sales_id::VARCHAR FROM check_sales_rules
