-- Key, quantity and amount of every row that the first build stores.
-- uses: park_missing_customer_first park_missing_product_first customer_summary product_summary
SELECT 'park_sales_missing_customer' AS table_name, sales_id AS id, quantity, NULL::DECIMAL(14, 2) AS amount
FROM park_missing_customer_first
UNION ALL SELECT 'park_sales_missing_product', sales_id, quantity, NULL FROM park_missing_product_first
UNION ALL SELECT 'stg_customer_sales', sales_id, quantity, sales_amount FROM customer_sales_full
UNION ALL SELECT 'stg_product_sales', sales_id, quantity, sales_amount FROM product_sales_full
UNION ALL SELECT 'rpt_customer_sales_summary', customer_id, total_quantity, total_sales_amount FROM customer_summary
UNION ALL SELECT 'rpt_product_sales_summary', product_id, total_quantity, total_sales_amount FROM product_summary
