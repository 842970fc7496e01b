-- The names of the six tables of a build.
SELECT unnest(['park_sales_missing_customer', 'park_sales_missing_product', 'stg_customer_sales', 'stg_product_sales',
               'rpt_customer_sales_summary', 'rpt_product_sales_summary']) AS table_name
