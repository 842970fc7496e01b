-- uses: current_sales current_customers customer_sales_merged
SELECT date_trunc('month', s.sales_date)::DATE AS sales_month,
       CASE WHEN c.customer_id IS NULL THEN 'parked'
            WHEN m.sales_id IS NULL THEN 'not_loaded'
            WHEN m.sales_amount IS DISTINCT FROM s.amount THEN 'amount_differs'
            ELSE 'loaded' END AS outcome,
       count(*) AS sale_count, sum(s.amount)::DECIMAL(24, 2) AS source_amount,
       sum(m.sales_amount)::DECIMAL(24, 2) AS loaded_amount
FROM (SELECT *, quantity * unit_price - discount_amount AS amount FROM current_sales) s
LEFT JOIN current_customers c ON c.customer_id = s.customer_id
LEFT JOIN customer_sales_merged m ON m.sales_id = s.sales_id
GROUP BY ALL
