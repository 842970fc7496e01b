SELECT *, 'Missing product_id in dim.dim_product_source' AS rejection_reason, TIMESTAMP '2026-01-01' AS parked_at,
       false AS is_resolved, NULL::TIMESTAMP AS resolved_at
FROM sales_source ANTI JOIN dim_product_source USING (product_id)
