-- The windows of the pipelines whose three sources are all in order.
-- uses: proposed_windows
FROM proposed_windows QUALIFY bool_and(status = 'ok') OVER (PARTITION BY pipeline_name)
