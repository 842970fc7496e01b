WITH batches AS (SELECT batch_no FROM sales_updates UNION SELECT batch_no FROM customer_updates),
seen AS (
    SELECT b.batch_no, s.sales_id, s.customer_id
    FROM batches b JOIN sales_updates s ON s.batch_no <= b.batch_no
    QUALIFY row_number() OVER (PARTITION BY b.batch_no, s.sales_id ORDER BY s.batch_no DESC) = 1
),
missing AS (
    SELECT sales_id, min(batch_no) AS parked_batch_no, max(batch_no) AS last_missing
    FROM seen s ANTI JOIN dim_customer_source USING (customer_id)
    WHERE NOT EXISTS (FROM customer_updates c WHERE c.customer_id = s.customer_id AND c.batch_no <= s.batch_no)
    GROUP BY sales_id
)
SELECT sales_id, customer_id, parked_batch_no, last_missing < seen.batch_no AS is_resolved,
       (SELECT min(b.batch_no) FROM batches b WHERE b.batch_no > last_missing) AS resolved_batch_no
FROM missing JOIN seen USING (sales_id)
WHERE seen.batch_no = (SELECT max(batch_no) FROM batches)
