-- uses: bootstrap_watermarks source_versions current_sales current_customers current_products product_sales_full
WITH windows AS (
    SELECT source_name, last_successful_watermark AS starts,
           coalesce(max(source_updated_at), last_successful_watermark) AS ends
    FROM bootstrap_watermarks
    LEFT JOIN (
        FROM source_versions
        WHERE batch_no IS NULL OR batch_no <= 1
        QUALIFY row_number() OVER (PARTITION BY source_name, source_id ORDER BY batch_no DESC NULLS LAST) = 1
    ) USING (source_name)
    GROUP BY source_name, last_successful_watermark
),
repaired AS (
    SELECT sales_id, order_number, product_id, product_name, category, store_id, sales_date, quantity,
           (quantity * s.unit_price - discount_amount)::DECIMAL(12, 2) AS sales_amount,
           s.source_updated_at, TIMESTAMP '2026-04-01' AS loaded_at
    FROM current_sales s JOIN current_customers c USING (customer_id) JOIN current_products p USING (product_id)
    WHERE EXISTS (
        FROM windows
        WHERE (source_name = 'sales' AND s.source_updated_at > starts AND s.source_updated_at <= ends)
           OR (source_name = 'customer' AND c.source_updated_at > starts AND c.source_updated_at <= ends)
           OR (source_name = 'product' AND p.source_updated_at > starts AND p.source_updated_at <= ends))
)
SELECT *, (SELECT ends FROM windows WHERE source_name = 'sales') AS sales_watermark
FROM (FROM product_sales_full UNION ALL FROM repaired)
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY sales_id)
