-- The stamp of every row of the three watermarked sources.
SELECT 'sales' AS source_name, source_updated_at AS stamp FROM sales_source
UNION ALL SELECT 'customer', source_updated_at FROM dim_customer_source
UNION ALL SELECT 'product', source_updated_at FROM dim_product_source
