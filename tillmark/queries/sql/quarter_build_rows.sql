-- Key, quantity and amount of every row stored after the quarter's run, and whether that run wrote it.
-- uses: customer_parking_merged product_parking_merged customer_summary_merged product_summary_merged
SELECT 'park_sales_missing_customer' AS table_name, sales_id AS id, quantity, NULL::DECIMAL(14, 2) AS amount,
       true AS is_written
FROM customer_parking_merged
UNION ALL SELECT 'park_sales_missing_product', sales_id, quantity, NULL, true FROM product_parking_merged
UNION ALL SELECT 'stg_customer_sales', sales_id, quantity, sales_amount, loaded_at = '2026-04-01' FROM customer_sales_merged
UNION ALL SELECT 'stg_product_sales', sales_id, quantity, sales_amount, loaded_at = '2026-04-01' FROM product_sales_merged
UNION ALL
SELECT 'rpt_customer_sales_summary', customer_id, total_quantity, total_sales_amount, true FROM customer_summary_merged
UNION ALL
SELECT 'rpt_product_sales_summary', product_id, total_quantity, total_sales_amount, true FROM product_summary_merged
