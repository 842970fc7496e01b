-- uses: customer_sales_full current_sales current_customers
SELECT sales_id, f.customer_id AS stored_customer_id, f.sales_amount AS stored_sales_amount,
       s.customer_id AS current_customer_id, true AS is_missing_customer
FROM current_sales s ANTI JOIN current_customers USING (customer_id) JOIN customer_sales_full f USING (sales_id)
