WITH cleaned AS (
    SELECT DISTINCT * REPLACE (trim(product_name, ' ') AS product_name, trim(category, ' ') AS category)
    FROM (FROM dim_product_source UNION ALL BY NAME FROM product_updates)
),
starts AS (
    FROM cleaned
    QUALIFY (product_code, product_name, category, unit_price, is_active) IS DISTINCT FROM
        lag((product_code, product_name, category, unit_price, is_active))
            OVER (PARTITION BY product_id ORDER BY batch_no NULLS FIRST)
)
SELECT * EXCLUDE (batch_no), (row_number() OVER by_batch)::INTEGER AS version_no,
       coalesce(batch_no, 0) AS from_batch_no, lead(batch_no) OVER by_batch AS to_batch_no
FROM starts
WINDOW by_batch AS (PARTITION BY product_id ORDER BY batch_no NULLS FIRST)
