-- The load time is left out: it is the time of the merge.
-- uses: stage_customers
SELECT sales_id, order_number, customer_id, first_name || ' ' || last_name AS customer_name, email AS customer_email,
       region_id, sales_date, quantity, (quantity * unit_price - discount_amount)::DECIMAL(12, 2) AS sales_amount,
       s.source_updated_at, batch_no
FROM sales_updates s JOIN stage_customers USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY batch_no DESC) = 1
