-- uses: stage_customers
SELECT sale.*, customer_code, first_name, last_name, email AS customer_email, region_id, is_active AS customer_is_active,
       NOT EXISTS (FROM dim_customer_source known WHERE known.customer_id = sale.customer_id) AS is_missing_customer,
       NOT EXISTS (FROM dim_product_source known WHERE known.product_id = sale.product_id) AS is_missing_product
FROM sales_source sale LEFT JOIN stage_customers USING (customer_id)
