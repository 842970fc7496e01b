-- uses: customer_sales_full customer_sales_changes
FROM (FROM customer_sales_full UNION ALL FROM customer_sales_changes)
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY sales_id)
