SELECT store_id, source_updated_at::DATE AS change_date, count(*) AS change_count,
       sum(quantity)::BIGINT AS total_quantity, max(source_updated_at) AS latest_stamp
FROM (SELECT DISTINCT * FROM sales_updates WHERE source_updated_at IS NOT NULL)
GROUP BY ALL
