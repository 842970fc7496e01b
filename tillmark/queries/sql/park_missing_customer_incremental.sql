-- uses: current_sales current_customers
FROM prior_parked_sales ANTI JOIN current_sales USING (sales_id)
UNION ALL
SELECT s.*, 'Missing customer_id in dim.dim_customer_source', coalesce(p.parked_at, '2026-04-01'), false, NULL
FROM current_sales s ANTI JOIN current_customers USING (customer_id) LEFT JOIN prior_parked_sales p USING (sales_id)
UNION ALL
SELECT s.*, 'Missing customer_id in dim.dim_customer_source', coalesce(p.parked_at, '2026-04-01'), true,
       coalesce(p.resolved_at, '2026-04-01')
FROM current_sales s SEMI JOIN current_customers USING (customer_id) JOIN prior_parked_sales p USING (sales_id)
