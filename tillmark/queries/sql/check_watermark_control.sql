-- uses: proposed_windows source_stamps
SELECT pipeline_name, source_name, status,
       if(status = 'ok', (SELECT count(*) FROM source_stamps s WHERE s.source_name = w.source_name AND stamp > starts), NULL)
           AS pending_rows
FROM proposed_windows w
