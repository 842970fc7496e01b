-- uses: current_sales changed_source_keys
WITH changed_sales AS (SELECT source_id FROM changed_source_keys WHERE source_name = 'sales'),
changed_customers AS (SELECT source_id FROM changed_source_keys WHERE source_name = 'customer')
FROM (
    SELECT sales_id,
           (sales_id IN (FROM changed_sales)) IS TRUE AS is_changed,
           (s.customer_id IN (FROM changed_customers)) IS TRUE AS by_customer,
           (p.customer_id IN (FROM changed_customers)) IS TRUE AS is_recovered
    FROM current_sales s FULL JOIN prior_parked_sales p USING (sales_id)
)
WHERE is_changed OR by_customer OR is_recovered
