-- uses: product_sales_full
SELECT store_id, store_name, region_id, region_name, country_name, count(sales_id) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity, sum(sales_amount)::DECIMAL(24, 2) AS total_sales_amount,
       min(sales_date) AS first_sale_date, max(sales_date) AS last_sale_date
FROM dim_store_source LEFT JOIN dim_region_source USING (region_id) LEFT JOIN product_sales_full USING (store_id)
GROUP BY ALL
