-- uses: current_sales
SELECT *, (quantity * unit_price - discount_amount)::DECIMAL(12, 2) AS expected_sales_amount
FROM current_sales
