-- uses: customer_sales_merged
SELECT customer_id, max(COLUMNS(['customer_name', 'customer_email', 'region_id'])), count(DISTINCT sales_id) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity, sum(sales_amount)::DECIMAL(14, 2) AS total_sales_amount,
       min(sales_date) AS first_sale_date, max(sales_date) AS last_sale_date, TIMESTAMP '2026-04-01' AS updated_at
FROM customer_sales_merged
GROUP BY customer_id
