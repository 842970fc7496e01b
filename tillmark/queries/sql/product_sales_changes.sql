-- uses: current_sales current_customers current_products
SELECT sales_id, order_number, product_id, product_name, category, store_id, sales_date, quantity,
       (quantity * s.unit_price - discount_amount)::DECIMAL(12, 2) AS sales_amount,
       s.source_updated_at, TIMESTAMP '2026-04-01' AS loaded_at
FROM current_sales s JOIN current_customers c USING (customer_id) JOIN current_products p USING (product_id)
WHERE (s.source_updated_at > '2026-01-01' AND s.source_updated_at <= '2026-03-31')
   OR (c.source_updated_at > '2025-12-31' AND c.source_updated_at <= '2026-03-30')
   OR (p.source_updated_at > '2025-12-30' AND p.source_updated_at <= '2026-03-29')
