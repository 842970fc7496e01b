-- The customer parking table after the first run and the quarter's run.
-- uses: current_sales current_customers park_missing_customer_first
SELECT s.*, 'Missing customer_id in dim.dim_customer_source' AS rejection_reason,
       coalesce(p.parked_at, '2026-04-01') AS parked_at, false AS is_resolved, NULL::TIMESTAMP AS resolved_at
FROM current_sales s ANTI JOIN current_customers USING (customer_id)
LEFT JOIN park_missing_customer_first p USING (sales_id)
UNION ALL
SELECT s.*, p.rejection_reason, p.parked_at, true, TIMESTAMP '2026-04-01'
FROM current_sales s SEMI JOIN current_customers USING (customer_id) JOIN park_missing_customer_first p USING (sales_id)
