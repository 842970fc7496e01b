-- uses: accepted_windows
SELECT pipeline_name, source_name, coalesce(ends, last_successful_watermark) AS last_successful_watermark
FROM source_watermarks LEFT JOIN accepted_windows USING (pipeline_name, source_name)
