-- uses: source_versions
WITH versions AS (
    SELECT DISTINCT source_name, source_id, batch_no, source_updated_at,
           rank() OVER (PARTITION BY source_name, source_id ORDER BY batch_no NULLS FIRST) = 1 AS is_new
    FROM source_versions
),
watermarks AS (
    SELECT source_name, batch_no,
           (SELECT max(source_updated_at) FROM versions e
            WHERE e.source_name = b.source_name AND (e.batch_no IS NULL OR e.batch_no < b.batch_no)) AS watermark
    FROM (SELECT DISTINCT source_name, batch_no FROM versions) b
)
SELECT source_name, source_id, batch_no, source_updated_at, watermark, is_new
FROM versions JOIN watermarks USING (source_name, batch_no)
WHERE source_updated_at IS NULL OR source_updated_at <= watermark
