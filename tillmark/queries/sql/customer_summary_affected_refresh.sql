-- uses: customer_summary_merged customer_sales_changes customer_sales_full
WITH touched AS (
    SELECT customer_id FROM customer_sales_changes
    UNION SELECT customer_id FROM customer_sales_full SEMI JOIN customer_sales_changes USING (sales_id)
)
SELECT * REPLACE (if(customer_id IN (FROM touched), updated_at, TIMESTAMP '2026-01-01') AS updated_at)
FROM customer_summary_merged
