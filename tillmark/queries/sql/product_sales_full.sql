-- uses: stage_products
SELECT sales_id, order_number, product_id, product_name, category, store_id, sales_date, quantity,
       (quantity * s.unit_price - discount_amount)::DECIMAL(12, 2) AS sales_amount,
       s.source_updated_at, TIMESTAMP '2026-01-01' AS loaded_at
FROM sales_source s SEMI JOIN dim_customer_source USING (customer_id) JOIN stage_products USING (product_id)
