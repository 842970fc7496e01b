-- uses: current_sales
SELECT product_id, count(*) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(quantity * unit_price - discount_amount), 0)::DECIMAL(24, 2) AS total_sales_amount
FROM current_sales SEMI JOIN dim_customer_source USING (customer_id) SEMI JOIN dim_product_source USING (product_id)
GROUP BY product_id
