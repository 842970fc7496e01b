-- uses: built_tables first_build_rows quarter_build_rows
SELECT table_name, count(q.id) AS row_count, sum(q.quantity)::BIGINT AS total_quantity,
       sum(q.amount)::DECIMAL(24, 2) AS total_amount,
       count(q.id) - count(f.id) AS rows_inserted, count(f.id) FILTER (q.is_written) AS rows_updated
FROM built_tables LEFT JOIN quarter_build_rows q USING (table_name) LEFT JOIN first_build_rows f USING (table_name, id)
GROUP BY table_name
