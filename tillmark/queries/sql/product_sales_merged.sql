-- uses: product_sales_full product_sales_changes
FROM (FROM product_sales_full UNION ALL FROM product_sales_changes)
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY sales_id)
