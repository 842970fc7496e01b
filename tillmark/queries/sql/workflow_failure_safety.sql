-- The first check to fail is on a source or a view, or on a table built from clean sources, whatever the windows.
-- uses: bootstrap_watermarks source_versions check_suite_run
WITH windows AS (
    SELECT source_name, last_successful_watermark AS watermark_start,
           coalesce(max(source_updated_at), last_successful_watermark) AS watermark_end
    FROM bootstrap_watermarks
    LEFT JOIN (
        FROM source_versions
        QUALIFY row_number() OVER (PARTITION BY source_name, source_id ORDER BY batch_no DESC NULLS LAST) = 1
    ) USING (source_name)
    GROUP BY source_name, last_successful_watermark
),
judged AS (
    SELECT *, EXISTS (FROM check_suite_run WHERE failures > 0)
        OR bool_or(watermark_start IS NULL OR watermark_end < watermark_start) OVER () AS fails
    FROM windows
)
SELECT * EXCLUDE (fails), if(fails, 'failed', 'succeeded') AS run_status,
       if(fails, watermark_start, watermark_end) AS stored_watermark
FROM judged
