-- uses: current_sales current_customers current_products product_sales_merged
WITH replayed AS (
    SELECT sales_id, order_number, product_id, product_name, category, store_id, sales_date, quantity,
           (quantity * s.unit_price - discount_amount)::DECIMAL(12, 2) AS sales_amount, s.source_updated_at
    FROM current_sales s JOIN current_customers c USING (customer_id) JOIN current_products p USING (product_id)
    WHERE (s.source_updated_at > '2025-10-01' AND s.source_updated_at <= '2026-01-01')
       OR (c.source_updated_at > '2025-10-01' AND c.source_updated_at <= '2026-01-01')
       OR (p.source_updated_at > '2025-10-01' AND p.source_updated_at <= '2026-01-01')
)
SELECT replayed.*, TIMESTAMP '2026-04-02' AS loaded_at,
       CASE WHEN earlier.sales_id IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM replayed THEN 'corrected'
            ELSE 'unchanged' END AS outcome
FROM replayed LEFT JOIN (SELECT * EXCLUDE (loaded_at) FROM product_sales_merged) earlier
    ON earlier.sales_id = replayed.sales_id
