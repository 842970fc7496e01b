-- The sales with all deliveries applied.
SELECT * EXCLUDE (batch_no)
FROM (FROM sales_source UNION ALL BY NAME FROM sales_updates)
QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY batch_no DESC NULLS LAST) = 1
