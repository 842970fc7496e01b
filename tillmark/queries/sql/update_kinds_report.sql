-- uses: source_versions
WITH kinds AS (
    SELECT source_name, batch_no, copies,
           CASE WHEN row_number() OVER by_batch = 1 THEN 'new'
                WHEN content IS DISTINCT FROM lag(content) OVER by_batch THEN 'changed'
                WHEN source_updated_at IS DISTINCT FROM lag(source_updated_at) OVER by_batch THEN 'stamp'
                ELSE 'identical' END AS kind
    FROM (SELECT source_name, source_id, batch_no, source_updated_at, content, count(*) AS copies
          FROM source_versions GROUP BY ALL)
    WINDOW by_batch AS (PARTITION BY source_name, source_id ORDER BY batch_no NULLS FIRST)
)
SELECT source_name, batch_no,
       count(*) FILTER (kind = 'new') AS new_rows,
       count(*) FILTER (kind = 'changed') AS changed_rows,
       count(*) FILTER (kind = 'stamp') AS stamp_only_rows,
       count(*) FILTER (kind = 'identical') AS identical_rows,
       sum(copies - 1)::BIGINT AS repeated_rows
FROM kinds
WHERE batch_no IS NOT NULL
GROUP BY ALL
