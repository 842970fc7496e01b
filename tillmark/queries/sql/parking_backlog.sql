-- uses: current_sales current_customers current_products
SELECT lookup_name, missing_id, count(*) AS sale_count,
       sum(quantity * unit_price - discount_amount)::DECIMAL(24, 2) AS held_amount,
       min(sales_date) AS first_sale_date, max(sales_date) AS last_sale_date
FROM (
    SELECT 'customer' AS lookup_name, customer_id AS missing_id, *
    FROM current_sales ANTI JOIN current_customers USING (customer_id)
    UNION ALL SELECT 'product', product_id, * FROM current_sales ANTI JOIN current_products USING (product_id)
)
GROUP BY ALL
