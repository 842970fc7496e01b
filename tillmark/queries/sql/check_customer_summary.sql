-- uses: customer_summary customer_summary_merged
SELECT customer_id,
       CASE WHEN a.total_orders IS NULL THEN 'not_in_summary'
            WHEN e.total_orders IS NULL THEN 'no_sales'
            WHEN false IN (a.total_orders = e.total_orders, a.total_quantity = e.total_quantity,
                           a.total_sales_amount = e.total_sales_amount, a.first_sale_date = e.first_sale_date,
                           a.last_sale_date = e.last_sale_date) THEN 'differs' END AS problem,
       a.total_sales_amount AS actual_amount, e.total_sales_amount AS expected_amount
FROM customer_summary a FULL JOIN customer_summary_merged e USING (customer_id)
WHERE problem IS NOT NULL
