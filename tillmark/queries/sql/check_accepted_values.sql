-- A boolean column can hold nothing but true, false and null, so is_resolved never gives a row.
SELECT 'rejection_reason' AS column_name, rejection_reason AS bad_value, count(*) AS row_count
FROM prior_parked_sales
WHERE rejection_reason <> 'Missing customer_id in dim.dim_customer_source'
GROUP BY rejection_reason
