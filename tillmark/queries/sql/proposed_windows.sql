-- The status and the next window of every pipeline and source.
-- uses: bootstrap_watermarks
WITH slots AS (
    SELECT pipeline_name, source_name, count(w.source_name) AS control_rows, max(w.last_successful_watermark) AS starts
    FROM (SELECT DISTINCT pipeline_name, unnest(['sales', 'customer', 'product']) AS source_name
          FROM source_watermarks WHERE pipeline_name IS NOT NULL)
    LEFT JOIN source_watermarks w USING (pipeline_name, source_name)
    GROUP BY pipeline_name, source_name
)
SELECT slots.pipeline_name, source_name, starts, coalesce(newest.last_successful_watermark, starts) AS ends,
       CASE WHEN NOT regexp_full_match(slots.pipeline_name, '[A-Za-z0-9_.-]+') THEN 'bad_name'
            WHEN control_rows = 0 THEN 'missing'
            WHEN control_rows > 1 THEN 'duplicate'
            WHEN starts IS NULL THEN 'null_watermark'
            WHEN ends < starts THEN 'backwards'
            ELSE 'ok' END AS status
FROM slots JOIN bootstrap_watermarks newest USING (source_name)
