-- uses: product_summary
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY total_sales_amount DESC, product_id))::INTEGER
           AS sales_rank,
       product_id, product_name, total_orders, total_sales_amount
FROM product_summary
WHERE total_sales_amount IS NOT NULL
QUALIFY sales_rank <= 10
