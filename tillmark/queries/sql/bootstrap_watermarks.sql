-- uses: source_stamps
SELECT 'retail_sales' AS pipeline_name, source_name, max(stamp) AS last_successful_watermark
FROM (SELECT unnest(['sales', 'customer', 'product']) AS source_name) LEFT JOIN source_stamps USING (source_name)
GROUP BY source_name
