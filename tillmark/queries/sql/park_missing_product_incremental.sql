-- uses: current_sales
WITH runs AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no NULLS FIRST) AS run_no,
           TIMESTAMP '2026-01-01' + to_months(coalesce(batch_no, 0)) AS run_time
    FROM (SELECT batch_no FROM sales_updates UNION SELECT batch_no FROM product_updates UNION SELECT NULL)
),
seen AS (
    SELECT r.run_no, r.batch_no, s.sales_id, s.product_id
    FROM runs r
    JOIN (FROM sales_source UNION ALL BY NAME FROM sales_updates) s ON s.batch_no IS NULL OR s.batch_no <= r.batch_no
    QUALIFY row_number() OVER (PARTITION BY r.run_no, s.sales_id ORDER BY s.batch_no DESC NULLS LAST) = 1
),
missing AS (
    SELECT sales_id, min(run_no) AS first_run, max(run_no) AS last_run
    FROM seen s ANTI JOIN dim_product_source USING (product_id)
    WHERE NOT EXISTS (FROM product_updates p WHERE p.product_id = s.product_id AND p.batch_no <= s.batch_no)
    GROUP BY sales_id
)
SELECT s.*, 'Missing product_id in dim.dim_product_source' AS rejection_reason, parking.run_time AS parked_at,
       recovery.run_no IS NOT NULL AS is_resolved, recovery.run_time AS resolved_at
FROM current_sales s
JOIN missing USING (sales_id)
JOIN runs parking ON parking.run_no = first_run
LEFT JOIN runs recovery ON recovery.run_no = last_run + 1
