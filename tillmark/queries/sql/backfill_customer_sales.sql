-- uses: current_customers customer_sales_rebuilt customer_sales_merged
WITH replayed AS (
    SELECT s.* EXCLUDE (loaded_at, is_affected)
    FROM customer_sales_rebuilt s JOIN current_customers c USING (customer_id)
    WHERE (s.source_updated_at > '2025-10-01' AND s.source_updated_at <= '2026-01-01')
       OR (c.source_updated_at > '2025-10-01' AND c.source_updated_at <= '2026-01-01')
)
SELECT replayed.*, TIMESTAMP '2026-04-02' AS loaded_at,
       CASE WHEN earlier.sales_id IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM replayed THEN 'corrected'
            ELSE 'unchanged' END AS outcome
FROM replayed LEFT JOIN (SELECT * EXCLUDE (loaded_at) FROM customer_sales_merged) earlier
    ON earlier.sales_id = replayed.sales_id
