-- Every row of the three changing sources and of their deliveries. The sources' own rows have no batch.
SELECT 'sales' AS source_name, sales_id AS source_id, batch_no, source_updated_at,
       [order_number, customer_id::VARCHAR, product_id::VARCHAR, store_id::VARCHAR, sales_date::VARCHAR,
        quantity::VARCHAR, unit_price::VARCHAR, discount_amount::VARCHAR] AS content
FROM (FROM sales_source UNION ALL BY NAME FROM sales_updates)
UNION ALL
SELECT 'customer', customer_id, batch_no, source_updated_at,
       [customer_code, first_name, last_name, email, region_id::VARCHAR, is_active::VARCHAR]
FROM (FROM dim_customer_source UNION ALL BY NAME FROM customer_updates)
UNION ALL
SELECT 'product', product_id, batch_no, source_updated_at,
       [product_code, product_name, category, unit_price::VARCHAR, is_active::VARCHAR]
FROM (FROM dim_product_source UNION ALL BY NAME FROM product_updates)
