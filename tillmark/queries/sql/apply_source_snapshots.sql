-- uses: source_versions
WITH ids AS (
    SELECT DISTINCT source_name, source_id, batch_no,
           rank() OVER (PARTITION BY source_name, source_id ORDER BY batch_no NULLS FIRST) = 1 AS is_first
    FROM source_versions
)
SELECT b.batch_no, t.table_name,
       count(*) FILTER (i.batch_no = b.batch_no AND i.is_first) AS rows_inserted,
       count(*) FILTER (i.batch_no = b.batch_no AND NOT i.is_first) AS rows_updated,
       count(*) FILTER (coalesce(i.batch_no <= b.batch_no, true) AND i.is_first) AS row_count
FROM (SELECT DISTINCT batch_no FROM ids WHERE batch_no IS NOT NULL) b
JOIN (VALUES ('sales', 'sales_source'), ('customer', 'dim_customer_source'), ('product', 'dim_product_source'))
    t(source_name, table_name) ON true
LEFT JOIN ids i ON i.source_name = t.source_name
GROUP BY b.batch_no, t.table_name
