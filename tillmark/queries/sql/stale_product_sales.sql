-- uses: product_sales_full current_sales current_customers current_products
FROM (
    SELECT sales_id, f.product_id AS stored_product_id, f.sales_amount AS stored_sales_amount,
           s.customer_id AS current_customer_id, s.product_id AS current_product_id,
           NOT EXISTS (FROM current_customers c WHERE c.customer_id = s.customer_id) AS is_missing_customer,
           NOT EXISTS (FROM current_products p WHERE p.product_id = s.product_id) AS is_missing_product
    FROM product_sales_full f JOIN current_sales s USING (sales_id)
)
WHERE is_missing_customer OR is_missing_product
