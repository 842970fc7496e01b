-- uses: current_sales changed_source_keys park_missing_customer_first park_missing_product_first
SELECT *,
       by_customer AND sales_id IN (SELECT sales_id FROM park_missing_customer_first) AS recovered_customer,
       by_product AND sales_id IN (SELECT sales_id FROM park_missing_product_first) AS recovered_product
FROM (
    SELECT sales_id,
           EXISTS (FROM changed_source_keys WHERE source_name = 'sales' AND source_id = sales_id) AS is_changed,
           EXISTS (FROM changed_source_keys WHERE source_name = 'customer' AND source_id = customer_id) AS by_customer,
           EXISTS (FROM changed_source_keys WHERE source_name = 'product' AND source_id = product_id) AS by_product
    FROM current_sales
)
WHERE is_changed OR by_customer OR by_product
