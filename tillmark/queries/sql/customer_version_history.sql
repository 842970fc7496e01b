WITH cleaned AS (
    SELECT DISTINCT * REPLACE (
        trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, lower(trim(email, ' ')) AS email)
    FROM (FROM dim_customer_source UNION ALL BY NAME FROM customer_updates)
),
starts AS (
    FROM cleaned
    QUALIFY (customer_code, first_name, last_name, email, region_id, is_active) IS DISTINCT FROM
        lag((customer_code, first_name, last_name, email, region_id, is_active))
            OVER (PARTITION BY customer_id ORDER BY batch_no NULLS FIRST)
)
SELECT * EXCLUDE (batch_no), (row_number() OVER by_batch)::INTEGER AS version_no,
       coalesce(batch_no, 0) AS from_batch_no, lead(batch_no) OVER by_batch AS to_batch_no
FROM starts
WINDOW by_batch AS (PARTITION BY customer_id ORDER BY batch_no NULLS FIRST)
