-- uses: accepted_windows
SELECT pipeline_name, source_name, strftime(starts, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS watermark_start,
       strftime(ends, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS watermark_end
FROM accepted_windows
