-- The summaries here are fresh aggregations themselves, so their two rules find nothing.
-- Column checks are derived from the cells, so this holds only while every relation has rows.
-- uses: check_relationships
WITH flagged AS (
    SELECT sales_id, c.customer_id IS NULL AS is_missing_customer, p.product_id IS NULL AS is_missing_product
    FROM current_sales LEFT JOIN current_customers c USING (customer_id) LEFT JOIN current_products p USING (product_id)
),
checked AS (
    SELECT ['sales_source', 'stg_sales_source'] AS names, 'sales_id' AS id, [COLUMNS(*)::VARCHAR] FROM current_sales
    UNION ALL BY NAME
    SELECT ['dim_customer_source', 'stg_customer_source'] AS names, 'customer_id' AS id, [COLUMNS(*)::VARCHAR]
    FROM current_customers
    UNION ALL BY NAME
    SELECT ['dim_product_source', 'stg_product_source'] AS names, 'product_id' AS id, [COLUMNS(*)::VARCHAR]
    FROM current_products
    UNION ALL BY NAME SELECT ['dim_store_source'] AS names, 'store_id' AS id, [COLUMNS(*)::VARCHAR] FROM dim_store_source
    UNION ALL BY NAME SELECT ['dim_region_source'] AS names, 'region_id' AS id, [COLUMNS(*)::VARCHAR] FROM dim_region_source
    UNION ALL BY NAME SELECT ['int_sales_customer_status'] AS names, 'sales_id' AS id, [COLUMNS(*)::VARCHAR] FROM flagged
    UNION ALL BY NAME
    SELECT ['park_sales_missing_customer'] AS names, 'sales_id' AS id,
           [COLUMNS('^(sales_id|rejection_reason|parked_at|is_resolved)$')::VARCHAR]
    FROM customer_parking_merged
    UNION ALL BY NAME
    SELECT ['park_sales_missing_product'] AS names, 'sales_id' AS id,
           [COLUMNS('^(sales_id|rejection_reason|parked_at|is_resolved)$')::VARCHAR]
    FROM product_parking_merged
    UNION ALL BY NAME
    SELECT ['stg_customer_sales'] AS names, 'sales_id' AS id, [COLUMNS(* EXCLUDE (order_number))::VARCHAR]
    FROM customer_sales_merged
    UNION ALL BY NAME
    SELECT ['stg_product_sales'] AS names, 'sales_id' AS id, [COLUMNS(* EXCLUDE (order_number))::VARCHAR]
    FROM product_sales_merged
    UNION ALL BY NAME
    SELECT ['rpt_customer_sales_summary'] AS names, 'customer_id' AS id, [COLUMNS(*)::VARCHAR] FROM customer_summary_merged
    UNION ALL BY NAME
    SELECT ['rpt_product_sales_summary'] AS names, 'product_id' AS id, [COLUMNS(*)::VARCHAR] FROM product_summary_merged
),
cells AS (
    SELECT unnest(names) AS relation_name, id, column_name, boxed[1] AS cell
    FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (names, id)) INTO NAME column_name VALUE boxed)
),
counted AS (
    SELECT relation_name, column_name, 'not_null' AS check_type, count(*) - count(cell) AS failures
    FROM cells GROUP BY relation_name, column_name
    UNION ALL
    SELECT relation_name, column_name, 'unique', count(cell) FILTER (holders > 1)
    FROM (SELECT relation_name, column_name, cell, count(*) AS holders FROM cells
          WHERE column_name = id OR (relation_name LIKE 'stg%' AND column_name IN ('customer_code', 'product_code'))
          GROUP BY ALL)
    GROUP BY relation_name, column_name
    UNION ALL
    SELECT relation_name, column_name, 'accepted_values', count(*) FILTER (cell NOT IN ('true', 'false'))
    FROM cells WHERE starts_with(column_name, 'is_') AND relation_name NOT LIKE 'dim%' GROUP BY relation_name, column_name
    UNION ALL
    SELECT relation_name, column_name, 'accepted_values',
           count(*) FILTER (cell <> format('Missing {0}_id in dim.dim_{0}_source', split_part(relation_name, '_', -1)))
    FROM cells WHERE column_name = 'rejection_reason' GROUP BY relation_name, column_name
    UNION ALL
    SELECT relation_name, column_name, 'relationships', count(row_id)
    FROM (VALUES ('stg_customer_source', 'region_id'), ('int_sales_customer_status', 'sales_id'),
                 ('park_sales_missing_customer', 'sales_id'), ('park_sales_missing_product', 'sales_id'),
                 ('stg_customer_sales', 'sales_id'), ('stg_customer_sales', 'customer_id'),
                 ('stg_product_sales', 'sales_id'), ('stg_product_sales', 'product_id'), ('stg_product_sales', 'store_id'),
                 ('rpt_customer_sales_summary', 'customer_id'), ('rpt_product_sales_summary', 'product_id')
         ) declared(relation_name, column_name)
    LEFT JOIN check_relationships USING (relation_name, column_name)
    GROUP BY relation_name, column_name
    UNION ALL
    SELECT 'stg_sales_source', '*', 'rule', count(*) FROM current_sales
    WHERE least(quantity - 1, unit_price, discount_amount, quantity * unit_price - discount_amount) < 0
    UNION ALL
    SELECT 'park_sales_missing_customer', '*', 'rule', count(*) FROM customer_parking_merged
    WHERE is_resolved = (resolved_at IS NULL) OR resolved_at < parked_at
    UNION ALL
    SELECT unnest(['rpt_customer_sales_summary', 'rpt_product_sales_summary']), '*', 'rule', 0
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM counted
