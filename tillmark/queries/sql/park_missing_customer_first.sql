SELECT *, 'Missing customer_id in dim.dim_customer_source' AS rejection_reason, TIMESTAMP '2026-01-01' AS parked_at,
       false AS is_resolved, NULL::TIMESTAMP AS resolved_at
FROM sales_source ANTI JOIN dim_customer_source USING (customer_id)
