-- uses: current_sales current_customers current_products
SELECT 'sales' AS source_name, sales_id AS source_id, source_updated_at
FROM current_sales WHERE source_updated_at > '2026-01-01' AND source_updated_at <= '2026-03-31'
UNION ALL
SELECT 'customer', customer_id, source_updated_at
FROM current_customers WHERE source_updated_at > '2025-12-31' AND source_updated_at <= '2026-03-30'
UNION ALL
SELECT 'product', product_id, source_updated_at
FROM current_products WHERE source_updated_at > '2025-12-30' AND source_updated_at <= '2026-03-29'
