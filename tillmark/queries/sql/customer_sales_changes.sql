-- uses: customer_sales_rebuilt
SELECT * EXCLUDE (is_affected) FROM customer_sales_rebuilt WHERE is_affected
