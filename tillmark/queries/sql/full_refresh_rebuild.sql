-- uses: built_tables quarter_build_rows
WITH with_customer AS (FROM current_sales SEMI JOIN current_customers USING (customer_id)),
with_both AS (FROM with_customer SEMI JOIN current_products USING (product_id)),
refreshed AS (
    SELECT 'park_sales_missing_customer' AS table_name, sales_id AS id
    FROM current_sales ANTI JOIN current_customers USING (customer_id)
    UNION ALL SELECT 'park_sales_missing_product', sales_id FROM current_sales ANTI JOIN current_products USING (product_id)
    UNION ALL SELECT 'stg_customer_sales', sales_id FROM with_customer
    UNION ALL SELECT 'stg_product_sales', sales_id FROM with_both
    UNION ALL SELECT DISTINCT 'rpt_customer_sales_summary', customer_id FROM with_customer
    UNION ALL SELECT DISTINCT 'rpt_product_sales_summary', product_id FROM with_both
),
matched AS (
    SELECT table_name, q.id AS id_before, r.id AS id_after
    FROM quarter_build_rows q FULL JOIN refreshed r USING (table_name, id)
)
SELECT table_name, count(id_before) AS rows_before, count(id_after) AS rows_after,
       count(id_before) FILTER (id_after IS NULL) AS keys_dropped,
       count(id_after) FILTER (id_before IS NULL) AS keys_added,
       if(count(id_after) > 0, TIMESTAMP '2026-04-02', NULL) AS oldest_run_time
FROM built_tables LEFT JOIN matched USING (table_name)
GROUP BY table_name
