-- uses: stage_customers
SELECT sales_id, order_number, customer_id, first_name || ' ' || last_name AS customer_name, email AS customer_email,
       region_id, sales_date, quantity, (quantity * unit_price - discount_amount)::DECIMAL(12, 2) AS sales_amount,
       s.source_updated_at, TIMESTAMP '2026-01-01' AS loaded_at
FROM sales_source s JOIN stage_customers USING (customer_id)
