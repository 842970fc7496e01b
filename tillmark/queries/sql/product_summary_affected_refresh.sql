-- uses: product_summary_merged product_sales_changes product_sales_full
WITH touched AS (
    SELECT product_id FROM product_sales_changes
    UNION SELECT product_id FROM product_sales_full SEMI JOIN product_sales_changes USING (sales_id)
)
SELECT * REPLACE (if(product_id IN (FROM touched), updated_at, TIMESTAMP '2026-01-01') AS updated_at)
FROM product_summary_merged
