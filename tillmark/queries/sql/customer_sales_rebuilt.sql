-- The current sales of known customers, enriched, and whether the quarter's windows select them.
-- uses: current_sales current_customers
SELECT sales_id, order_number, customer_id, first_name || ' ' || last_name AS customer_name, email AS customer_email,
       region_id, sales_date, quantity, (quantity * unit_price - discount_amount)::DECIMAL(12, 2) AS sales_amount,
       s.source_updated_at, TIMESTAMP '2026-04-01' AS loaded_at,
       (s.source_updated_at > '2026-01-01' AND s.source_updated_at <= '2026-03-31')
           OR (c.source_updated_at > '2025-12-31' AND c.source_updated_at <= '2026-03-30') AS is_affected
FROM current_sales s JOIN current_customers c USING (customer_id)
