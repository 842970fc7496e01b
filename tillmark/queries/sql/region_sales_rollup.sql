-- uses: customer_sales_full
SELECT CASE grouping(country_name, region_id) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'total' END AS level_name,
       country_name, region_id, count(DISTINCT customer_id) AS customer_count, count(*) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity, sum(sales_amount)::DECIMAL(24, 2) AS total_sales_amount
FROM customer_sales_full LEFT JOIN dim_region_source USING (region_id)
GROUP BY ROLLUP (country_name, region_id)
HAVING count(*) > 0
